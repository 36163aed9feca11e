"""Jobs over the collections: each function takes a session and the folder
holding the collections and returns a DataFrame."""

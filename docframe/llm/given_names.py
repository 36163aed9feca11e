"""Given names that are common in several parts of the world."""

from __future__ import annotations

GIVEN_NAMES = frozenset("""
    Aaron Abdul Abdullah Abigail Adam Adrian Adriana Agnes Agnieszka Ahmed Aidan Aisha Alan Albert Alberto Alejandra Alejandro Alessandro Alex
    Alexander Alexandra Alexis Alfred Ali Alice Alicia Alison Amanda Amelia Amina Amir Amit Amy Ana Anastasia Anders Andre Andrea Andreas Andrew
    Angela Angelica Anil Anita Anja Anjali Ann Anna Anne Annette Anthony Antoine Anton Antonio Arjun Arthur Arturo Astrid Audrey Axel Ayesha
    Barbara Beatrice Beatriz Benjamin Bernard Bernd Beth Betty Beverly Bilal Birgit Bradley Brandon Brenda Brian Bruce Bruno Bryan Camille
    Carl Carla Carlos Carmen Carol Caroline Carolyn Catherine Cecilia Charles Charlotte Cheryl Chloe Christian Christina Christine Christoph
    Christopher Cindy Claire Clara Claudia Colin Connor Craig Cristina Cynthia Daniel Daniela Danielle Darren David Deborah Deepak Denise Dennis
    Derek Diana Diane Diego Dieter Dimitri Dmitri Dominic Donald Donna Dorothy Douglas Dylan Edith Eduardo Edward Eileen Elaine Elena Eleanor
    Elias Elijah Elisabeth Elizabeth Ellen Emil Emily Emma Emmanuel Enrique Eric Erica Erik Ernst Esther Ethan Eugene Eva Evelyn Fabian Fatima
    Felix Fernando Fiona Florian Frances Francesca Francesco Francisco Frank Franz Fred Frederick Friedrich Gabriel Gabriela Gareth Gary Geoffrey
    George Gerald Gerhard Giovanni Giulia Giuseppe Gloria Gordon Graham Greg Gregory Greta Guillaume Guillermo Gustavo Hamza Hannah Hans Harold
    Harry Hassan Hector Heather Heike Heinrich Heinz Helen Helena Helga Henrik Henry Herbert Hiroshi Howard Hugo Ian Ibrahim Igor Ines Ingrid
    Irene Isaac Isabel Isabella Ivan Jack Jacob Jacqueline Jacques Jakob James Jan Jane Janet Janice Jason Javier Jean Jeffrey Jennifer Jeremy
    Jerry Jesse Jessica Jesus Joan Joanna Joao Joaquin Joe Joel Johan Johann Johannes John Jonas Jonathan Jorge Jose Josef Joseph Joshua Joyce
    Juan Juana Judith Judy Julia Julian Julie Juliette Justin Karen Karin Karl Katarzyna Kate Katharina Katherine Kathleen Kathryn Katja Keith
    Kelly Kenji Kenneth Kevin Kimberly Klaus Krzysztof Kumar Kurt Kyle Lars Laura Lauren Laurent Lawrence Leah Lena Leon Leonardo Leonie Liam
    Linda Lisa Lorenzo Louis Louise Luca Lucas Lucia Lucy Luis Luisa Lukas Magdalena Manuel Manuela Marc Marcel Marco Marcus Margaret Margarita
    Maria Mariam Mariana Marie Marilyn Mario Marion Marta Martha Martin Martina Mary Mateo Matteo Matthew Matthias Maurice Maximilian Megan
    Mehmet Melanie Melissa Mercedes Michael Michel Michelle Miguel Mikhail Mohamed Mohammad Mohammed Monica Monika Muhammad Mustafa Nadia Nancy
    Natalia Natalie Nathan Neil Nicholas Nicolas Nicole Niklas Nina Noah Nora Norman Oleg Olga Oliver Olivia Olivier Omar Oscar Otto Pablo Pamela
    Patricia Patrick Paul Paula Pauline Pedro Peter Petra Philip Philippe Pierre Piotr Priya Rachel Rafael Rahul Rajesh Ralph Ramon Raquel Raul
    Raymond Rebecca Renate Ricardo Richard Rita Robert Roberto Roger Roland Ronald Rosa Ruth Ryan Sabine Samantha Samuel Sandra Sanjay Santiago
    Sara Sarah Scott Sean Sebastian Sergei Sergio Sharon Shirley Silvia Simon Simone Sofia Sophia Sophie Stefan Stefanie Stephanie Stephen Steven
    Stuart Sunil Susan Susanne Sven Sylvia Takashi Tamara Tanja Tatiana Teresa Theodore Theresa Thomas Tiffany Timothy Tobias Tomasz Tyler Ursula
    Valentina Valerie Vanessa Veronica Victor Victoria Vijay Vincent Virginia Vladimir Walter Wei Werner William Wolfgang Xavier Yasmin Youssef
    Yuki Yusuf Yvonne Zachary Zoe""".split())

"""Batch text embedding with a pluggable sentence encoder.

``embed_column`` runs an iterator pandas UDF: the encoder is built once per
task (not once per row) and fed Arrow batches of texts, which is how model
inference belongs in Spark. Besides the encoder that
``docframe.operators.text_encoder`` trains, two are provided:

* ``HashingEncoder`` - a deterministic bag-of-tokens feature-hashing encoder
  (signed buckets, L2-normalised). It needs no model file, so it serves
  pipelines and tests; texts sharing words get similar vectors.
* ``OnnxEncoder`` - a sentence-transformer exported to ONNX, run with
  ``onnxruntime`` and a ``tokenizers`` tokenizer file, mean-pooled and
  normalised. The model files are supplied by the user.

An encoder factory is any picklable callable returning an object with
``encode(list[str]) -> np.ndarray`` of shape ``(n, dims)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Same token rule as the text index: runs of letters, marks and decimal digits.
TOKEN_RE = r"[\p{L}\p{M}\p{Nd}]+"


@dataclass(frozen=True)
class HashingEncoder:
    """Feature-hashing sentence encoder of width ``dims``."""

    dims: int = 384
    seed: int = 0

    def encode(self, texts: list[str]) -> np.ndarray:
        import regex
        import xxhash

        pattern = regex.compile(TOKEN_RE)
        out = np.zeros((len(texts), self.dims), dtype=np.float64)
        for i, text in enumerate(texts):
            for tok in pattern.findall(text.lower()):
                h = xxhash.xxh64_intdigest(tok, seed=self.seed)
                out[i, h % self.dims] += 1.0 if (h >> 63) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)


@dataclass(frozen=True)
class OnnxEncoder:
    """Mean-pooled ONNX sentence encoder (model and tokenizer files given).

    Texts over ``max_length`` tokens are encoded in pieces of that length, which
    count by their tokens in the text's mean."""

    model_path: str
    tokenizer_path: str
    max_length: int = 256
    batch_pieces: int = 256

    def encode(self, texts: list[str]) -> np.ndarray:
        session, tokenizer = _onnx_parts(self.model_path, self.tokenizer_path, self.max_length)
        pieces = [(i, p) for i, e in enumerate(tokenizer.encode_batch(texts)) for p in (e, *e.overflowing)]
        names = {i.name for i in session.get_inputs()}
        sums, tokens = 0.0, np.zeros((len(texts), 1))
        for start in range(0, len(pieces), self.batch_pieces):
            of, enc = zip(*pieces[start:start + self.batch_pieces])
            ids = np.array([e.ids for e in enc], dtype=np.int64)
            mask = np.array([e.attention_mask for e in enc], dtype=np.int64)
            feeds = {"input_ids": ids, "attention_mask": mask}
            if "token_type_ids" in names:
                feeds["token_type_ids"] = np.zeros_like(ids)
            hidden = session.run(None, {k: v for k, v in feeds.items() if k in names})[0]
            weights = mask[..., None].astype(np.float64)
            part = np.zeros((len(texts), hidden.shape[2]))
            np.add.at(part, list(of), (hidden * weights).sum(axis=1))
            np.add.at(tokens, list(of), weights.sum(axis=1))
            sums = sums + part
        pooled = sums / np.maximum(tokens, 1e-9)
        return pooled / np.maximum(np.linalg.norm(pooled, axis=1, keepdims=True), 1e-12)


_ONNX_CACHE: dict = {}


def _onnx_parts(model_path: str, tokenizer_path: str, max_length: int):
    key = (model_path, tokenizer_path, max_length)
    if key not in _ONNX_CACHE:
        import onnxruntime as ort
        from tokenizers import Tokenizer

        tok = Tokenizer.from_file(tokenizer_path)
        tok.enable_padding()
        tok.enable_truncation(max_length)
        _ONNX_CACHE[key] = (ort.InferenceSession(model_path), tok)
    return _ONNX_CACHE[key]


def embed_column(text: Column | str, encoder_factory: Callable[[], object] = HashingEncoder,
                 batch_rows: int = 256) -> Column:
    """Column of ``array<float>`` embeddings of ``text``; null or empty text
    gives a null vector."""

    @F.pandas_udf("array<float>")
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_factory()
        for texts in batches:
            present = texts.notna() & (texts.astype("string").str.len() > 0)
            result = pd.Series([None] * len(texts), dtype=object)
            idx = np.nonzero(present.to_numpy())[0]
            for start in range(0, len(idx), batch_rows):
                part = idx[start:start + batch_rows]
                vecs = encoder.encode([texts.iloc[j] for j in part]).astype(np.float32)
                for j, v in zip(part, vecs):
                    result.iloc[j] = v
            yield result

    col = F.col(text) if isinstance(text, str) else text
    return embed(col)

"""Embedding models that ``operators.embedding`` can run on executors."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path
from typing import Protocol

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from broadsheet.functions.text import fold_case_and_accents
from broadsheet.functions.vectors import is_valid_vector, to_matrix
from broadsheet.schemas import EMBEDDING_DIMENSIONS

DEFAULT_MODEL = "hashed-words-768"
# In single precision, this many word vectors take 300 MiB.
MAX_WORD_VECTORS = 102_400

_WORD = r"[\p{L}\p{N}]+"

Encoder = Callable[[list[str]], np.ndarray]


class EmbeddingModel(Protocol):
    """A picklable model specification whose encoder maps texts to an embedding matrix.

    ``load`` runs once per Python worker for all instances with the same ``repr``.
    """

    name: str

    def load(self) -> Encoder:
        """Load the model in the current process and return its encoder."""


def _word_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the case- and accent-folded vocabulary and the document-term count matrix."""
    joined = fold_case_and_accents(
        "".join(f"{text.replace(chr(10), ' ')}\n" for text in texts)
    )
    tokens = np.array(regex.findall(f"{_WORD}|\n", joined), dtype=object)
    is_separator = tokens == "\n"
    token_ids, vocab = pd.factorize(tokens[~is_separator])
    flat_indices = np.cumsum(is_separator)[~is_separator] * len(vocab) + token_ids
    return vocab, np.bincount(flat_indices, minlength=len(texts) * len(vocab)).reshape(
        len(texts), len(vocab)
    )


@dataclass(frozen=True)
class HashedWords:
    """Signed feature hashing of accent-folded words (Weinberger et al. 2009).

    Requires no model files, but does not capture synonyms.
    """

    name: str = DEFAULT_MODEL

    def load(self) -> Encoder:
        """Return an encoder that produces a nonzero vector for every non-blank text."""

        def encode(texts: list[str]) -> np.ndarray:
            vocab, counts = _word_counts(texts)
            rows, columns = np.nonzero(counts)
            hashes = np.fromiter(map(zlib.crc32, map(str.encode, vocab)), np.int64)[
                columns
            ]
            weights = np.where(hashes & 1, 1, -1) * (1 + np.log(counts[rows, columns]))
            matrix = np.zeros((len(texts), EMBEDDING_DIMENSIONS))
            np.add.at(matrix, (rows, (hashes >> 1) % EMBEDDING_DIMENSIONS), weights)
            matrix[~matrix.any(axis=1), 0] = 1
            return matrix

        return encode


@dataclass(frozen=True)
class WordVectors:
    """Pretrained word vectors. Embeds a text by summing the vectors of its in-vocabulary words, including repeats."""

    name: str
    table: Broadcast = field(repr=False)
    edition: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def of(cls, vectors_df: DataFrame, name: str = "word-vectors") -> WordVectors:
        """Build a model from accent-folded ``token`` and ``embedding`` columns, dropping words with invalid vectors."""
        valid_df = vectors_df.where(is_valid_vector("embedding")).where(
            "token IS NOT NULL"
        )
        if valid_df.count() > MAX_WORD_VECTORS:
            raise ValueError(
                f"A model of over {MAX_WORD_VECTORS} words is too large to broadcast; export it to ONNX."
            )
        table = valid_df.selectExpr(
            "token", "CAST(embedding AS array<float>) AS embedding"
        ).toArrow()
        return cls(name, vectors_df.sparkSession.sparkContext.broadcast(table))

    def load(self) -> Encoder:
        """Return an encoder that produces a zero vector for texts with no in-vocabulary words."""
        table = self.table.value
        vocab_index = pd.Index(table["token"].to_pylist(), dtype=object)
        matrix = (
            to_matrix(table["embedding"])
            if len(table)
            else np.empty((0, EMBEDDING_DIMENSIONS))
        )

        def encode(texts: list[str]) -> np.ndarray:
            words, counts = _word_counts(texts)
            token_ids = vocab_index.get_indexer(words)
            return (
                counts[:, token_ids >= 0].astype(np.float64)
                @ matrix[token_ids[token_ids >= 0]]
            )

        return encode


@dataclass(frozen=True)
class OnnxModel:
    """A transformer exported to ONNX. ``name`` is the file's path on the executors, beside its ``tokenizer.json``."""

    name: str
    window_tokens: int = 256

    def load(self) -> Encoder:
        """Return an encoder that sum-pools all token embeddings, splitting long texts into multiple windows."""
        import onnxruntime
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_file(
            str(Path(self.name).with_name("tokenizer.json"))
        )
        tokenizer.enable_truncation(self.window_tokens)
        tokenizer.no_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(self.name, options)

        def encode(texts: list[str]) -> np.ndarray:
            windows_by_text = [
                [encoding, *encoding.overflowing]
                for encoding in map(tokenizer.encode, texts)
            ]
            windows = [
                window.ids
                for text_windows in windows_by_text
                for window in text_windows
            ]
            lengths = np.array([len(window) for window in windows])
            mask = (np.arange(lengths.max()) < lengths[:, None]).astype(np.int64)
            input_ids = np.zeros_like(mask)
            input_ids[mask == 1] = np.concatenate(windows)
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask,
                "token_type_ids": np.zeros_like(mask),
            }
            token_embeddings = session.run(
                None, {node.name: inputs[node.name] for node in session.get_inputs()}
            )[0]
            window_embeddings = np.einsum("wt,wtd->wd", mask, token_embeddings)
            return np.add.reduceat(
                window_embeddings, np.cumsum([0, *map(len, windows_by_text[:-1])])
            )

        return encode


@dataclass(frozen=True)
class SentenceTransformerModel:
    """A ``sentence-transformers`` model. The package must be installed on the executors."""

    name: str

    def load(self) -> Encoder:
        """Return an encoder that wraps ``SentenceTransformer.encode``."""
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise RuntimeError(
                f"The model {self.name} needs the sentence-transformers package."
            ) from error
        model = SentenceTransformer(self.name)
        return lambda texts: model.encode(
            texts, batch_size=len(texts), show_progress_bar=False
        )


def resolve_model(model: EmbeddingModel | str) -> EmbeddingModel:
    """Resolve the built-in model name, an ``.onnx`` file path or a ``sentence-transformers`` name to a model."""
    if not isinstance(model, str):
        return model
    if model == DEFAULT_MODEL:
        return HashedWords()
    return (
        OnnxModel(model) if model.endswith(".onnx") else SentenceTransformerModel(model)
    )

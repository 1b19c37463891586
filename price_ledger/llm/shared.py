"""Helpers shared by the text jobs: the cluster's shared folder and cached word codes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote, urlparse

import numpy as np
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from price_ledger.sources.staging import Staging

NOT_WORD = re.compile(r"[\W_]+")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps neither
    recompute it nor depend on the executors that made it."""
    return Staging(df.sparkSession, new_folder(df.sparkSession, "staged"))(df, name)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a shared path, for use inside tasks."""
    url = urlparse(path)
    if url.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(url.path)
    return fs.FileSystem.from_uri(path)


def word_code(token: str) -> int:
    """63-bit code of a token in lower case without punctuation; 0 if nothing is left."""
    word = NOT_WORD.sub("", token.lower())
    return (xxhash.xxh64_intdigest(word) >> 1) | 1 if word else 0


class Codes(dict):
    """Cache of ``code(token)``; it empties itself at ``limit`` entries."""

    def __init__(self, code: Callable[[str], int] = word_code, limit: int = 400_000):
        super().__init__()
        self.code, self.limit = code, limit

    def __missing__(self, token: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[token] = self.code(token)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """One code per white-space-delimited token of the whole text."""
        tokens = (text or "").split()
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))

    def words(self, text: str | None) -> np.ndarray:
        """As :meth:`of`, without the tokens that hold no letter or digit."""
        codes = self.of(text)
        return codes[codes != 0]

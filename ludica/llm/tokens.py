"""Token ids of whole texts, encoded once per distinct word instead of once per occurrence.

Byte-pair tokenizers split a text into words before they merge bytes, so a text's ids are the ids of its
words put together. ``TextEncoder`` cuts texts at places where every supported tokenizer cuts too, encodes
unseen pieces through the ``tokenizers`` library, and remembers a bounded number of them.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE = r"\t-\r "
_MARK = r"\x00-\x08\x0e-\x1f!-/:-@\[-`{-\x7f"
_LETTER = r"A-Za-zÀ-ÖØ-öø-įı-ſ"
_WORD = "0-9" + _LETTER
# A piece ends after a letter, digit or ASCII mark and before an ASCII mark or space. Anything else (other
# scripts, combining marks, unusual spaces) stays inside one piece up to the next such place.
PIECE = re.compile(
    f"[{_SPACE}]*+(?:[{_WORD}]++|[{_MARK}]++[{_WORD}]*+)(?![^{_SPACE}{_MARK}])"
    f"|[\\s\\S]+?[{_WORD}](?=[{_SPACE}{_MARK}])|[\\s\\S]+")
PLAIN_WORD = re.compile(f" ?[{_LETTER}]+")
LETTERS = [chr(c) for c in range(0x180) if PLAIN_WORD.fullmatch(chr(c))]

# Common words turn up early, so the first pieces seen are the ones to remember.
REMEMBERED_PIECES = 500_000
LONGEST_REMEMBERED = 64
TEXTS_AT_ONCE = 128


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder(dict):
    """Ids of text pieces, encoded when first asked for, and of whole texts put together from them.

    Special-token strings in a text count as ordinary text.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._merge = self._tokenizer.model.tokenize
        # How the model sees letters and a leading space, so that plain words skip the general path.
        self._forms = {ord(c): self._form(c) for c in LETTERS} | {32: self._form(" a")[:-1]}

    def _form(self, piece: str) -> str:
        normalizer = self._tokenizer.normalizer
        text = normalizer.normalize_str(piece) if normalizer else piece
        return "".join(form for form, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def __missing__(self, piece: str) -> bytes:
        if PLAIN_WORD.fullmatch(piece):
            ids = [token.id for token in self._merge(piece.translate(self._forms))]
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        ids = array("I", ids).tobytes()
        if len(self) < REMEMBERED_PIECES and len(piece) <= LONGEST_REMEMBERED:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text as unsigned 32-bit numbers; a null text counts as an empty one."""
        return np.frombuffer(b"".join(map(self.__getitem__, PIECE.findall(text or ""))), dtype=np.uint32)


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of this Python worker, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's content; it travels with the job, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_batches(definition: str, batches: Iterable[pa.RecordBatch], text: str = "text",
                   end_id: int | None = None) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Small slices of Arrow batches with the ids of their texts, each followed by ``end_id`` if given."""
    encoder = text_encoder(definition)
    end = np.array([] if end_id is None else [end_id], dtype="<u4")
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            ids = [encoder.encode(t.as_py()) for t in part.column(part.schema.get_field_index(text))]
            yield part, [np.concatenate([i, end]) for i in ids] if len(end) else ids


def encoded_lengths(docs: DataFrame, tokenizer: str, text: str = "text", end_id: int | None = None,
                    name: str = "n_tokens") -> DataFrame:
    """``docs`` without its text, plus the number of token ids of the whole text."""
    definition = read_definition(tokenizer)
    kept = [c for c in docs.columns if c not in (text, name)]
    schema = T.StructType([*docs.select(*[F.col(f"`{c}`") for c in kept]).schema.fields,
                           T.StructField(name, T.LongType())])

    def count(batches):
        for part, ids in encode_batches(definition, batches, text, end_id):
            columns = [part.column(part.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([len(i) for i in ids], pa.int64())],
                                             [*kept, name])

    return docs.select(*[F.col(f"`{c}`") for c in [*kept, text]]).mapInArrow(count, schema)

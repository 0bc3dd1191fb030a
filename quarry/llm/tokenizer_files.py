"""Reading tokenizer files in the JSON layout that the public tokenizers library uses."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Splits text into the pieces of byte-level vocabularies with 50,257 entries.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The file's JSON text. It is read where the job is planned and sent to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Bytes that print in Latin-1 stand for themselves; the others take the code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


def byte_level_encoder(spec_json: str) -> tuple[Callable[[str], np.ndarray], list[bytes]]:
    """A fast text-to-ids function for a byte-level tokenizer file, and the bytes of each id.

    In such a file ids of ordinary entries are their merge ranks. The fast encoder
    refuses runs of a million equal characters and more; the slower one of the file itself takes those texts.
    """
    spec = json.loads(spec_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    of = {letter: byte for byte, letter in enumerate(byte_letters())}
    ranks = {bytes(of[c] for c in s): i for s, i in spec["model"]["vocab"].items() if s not in special}
    strings = [b""] * (max([*ranks.values(), *special.values()]) + 1)
    for s, i in ranks.items():
        strings[i] = s
    fast = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(Tokenizer.from_str(spec_json).encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode, strings

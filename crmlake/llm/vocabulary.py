"""Vocabulary files of byte-level BPE tokenizers, as JSON with a vocabulary and its merges."""

from __future__ import annotations

import json
import os

#: Environment variable that names the folder of the vocabulary files.
FOLDER_VARIABLE = "TOKENIZER_DIR"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ[FOLDER_VARIABLE], name)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_vocabulary(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def special_tokens(vocabulary: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in vocabulary["added_tokens"]}

"""Finding and reading the JSON files of the `tokenizers` library."""

import os
from pathlib import Path

from tokenizers import Tokenizer

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
MAX_TOKENIZER_BYTES = 64 << 20

# Byte-level vocabularies spell these bytes as themselves, and the others as the characters from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_UNICODE = {
    byte: 0x100 + place
    for place, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}
UNICODE_TO_BYTE = {character: byte for byte, character in BYTE_TO_UNICODE.items()}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def read_tokenizer_json(path: str) -> str:
    """A tokenizer's JSON text. It is broadcast, so its size is checked and executors need no copy of the file."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON text, for whole texts: it neither truncates nor pads."""
    # A task has one core. The library's own threads would only wait on each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer

"""What counting and packing tokens have in common: tokenizer files, and which texts can be cut
into pre-tokens here.

Byte-pair merges never cross the borders of a pre-token, so the ids of a text are the ids of
its pre-tokens in a row.
"""

from __future__ import annotations

import os
from functools import lru_cache

import regex

# Characters on which the pattern engines and Unicode tables of all versions agree: ASCII,
# Latin letters and common punctuation. Texts with others are encoded whole by the library.
UNUSUAL = regex.compile(r"[^\t\n\r -~¡-¬®-ɏ‐-‧€]")

# A table of this many pre-tokens takes some 200 MB; it is then started afresh.
TABLE_SIZE = 1_000_000


def tokenizer_text(path: str) -> str:
    """The tokenizer file at ``path``, read where the job is planned and sent along with
    it, so that executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """File ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_tokenizer(text: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(text)


def is_plain(text: str) -> bool:
    """Whether ``text`` can be cut into pre-tokens here: no unusual characters and nothing
    that could be a special token."""
    return "<|" not in text and (text.isascii() and text.isprintable() or not UNUSUAL.search(text))


def byte_characters() -> list[str]:
    """How byte-level vocabularies write each byte: printable ones as themselves, the others
    as the characters from 256 on."""
    hidden = iter(range(256, 512))
    return [chr(b if 33 <= b < 127 or 161 <= b < 173 or b > 173 else next(hidden)) for b in range(256)]

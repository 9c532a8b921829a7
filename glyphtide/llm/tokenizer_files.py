"""Tokenizer vocabularies, read once and handed to the tasks that need them."""

import hashlib
import os
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
# The largest public vocabularies take about half of this.
_MAX_BYTES = 64 << 20


@dataclass(frozen=True)
class TokenizerFile:
    """The ``content`` of a vocabulary file, and the ``library`` that understands it."""

    library: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read an absolute path, or a name in ``folder``, by default in ``$TOKENIZER_DIR``."""
        path = Path(name)
        if not path.is_absolute():
            path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path} must end in one of {', '.join(_LIBRARIES)}")
        if path.stat().st_size > _MAX_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    def version_digest(self) -> str:
        """A digest that changes with the vocabulary and with the release of its library."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

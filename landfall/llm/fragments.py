"""Token ids of texts from the ids of their fragments, each distinct fragment encoded once."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

from tokenizers import Tokenizer

from landfall.llm.texts import CACHE_ENTRIES

TOGETHER = 200_000
REMEMBERED_CHARS = 8_000_000


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class FragmentEncoder:
    """A tokenizer file and the packed ids of the fragments seen lately.

    Spark sends one as a broadcast value.  A Python worker keeps that from task to
    task, so each task releases the tables it built.
    """

    remembered = CACHE_ENTRIES

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.definition = file.read()
        self.library = None

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "library": None}

    def prepare(self) -> None:
        """Build the library's tables where they are used."""
        if self.library is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
            self.library = Tokenizer.from_str(self.definition)
            self.library.no_truncation()
            self.library.no_padding()
            self.known: dict = {}
            self.held = 0

    def release(self) -> None:
        self.library, self.known, self.held = None, {}, 0

    def fragments(self, text: str) -> Iterator[list]:
        """The text's fragments, in lists of bounded length."""
        raise NotImplementedError

    def learn(self, new: list) -> None:
        """Add the ids of new fragments to ``known``."""
        texts = [f if isinstance(f, str) else f.decode() for f in new]
        for fragment, found in zip(new, self.library.encode_batch(texts, add_special_tokens=False)):
            self.known[fragment] = packed(found.ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        self.prepare()
        out: list[list[bytes]] = [[] for _ in texts]
        waiting, count = [], 0

        def flush() -> None:
            distinct = set().union(*(fragments for _, fragments in waiting))
            if len(self.known) + len(distinct) > self.remembered or self.held > REMEMBERED_CHARS:
                self.known.clear()
                self.held = 0
            new = [f for f in distinct if f not in self.known]
            self.held += sum(map(len, new))
            self.learn(new)
            for place, fragments in waiting:
                out[place].append(b"".join(map(self.known.__getitem__, fragments)))
            waiting.clear()

        for place, text in enumerate(texts):
            for fragments in self.fragments(text):
                waiting.append((place, fragments))
                count += len(fragments)
                if count >= TOGETHER:
                    flush()
                    count = 0
        flush()
        return [b"".join(parts) for parts in out]

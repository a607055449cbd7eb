"""A BPE vocabulary for tokenizing text word by word."""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

DEFAULT_FILE = "word_bpe_49k.json"

_WORDS_PER_CALL = 128


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer ``definition`` in the tokenizers library's JSON format, serialized with each Spark task."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, defaulting to ``DEFAULT_FILE`` in the TOKENIZER_DIR directory.

        The tokenizer must drop whitespace and have no decoder. This ensures that encoding a text is equivalent to
        encoding its words separately, and that decoding just joins the tokens.
        """
        vocabulary = cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
                "utf-8"
            )
        )
        tokenizer = vocabulary.tokenizer()
        text_ids, *ids_per_word = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in ("a \n b", "a", "b")
        )
        if tokenizer.decoder is not None or text_ids != list(chain(*ids_per_word)):
            raise ValueError("The tokenizer must drop white space and have no decoder.")
        return vocabulary

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def word_encoder(self) -> Callable[[Sequence[str]], pa.ListArray]:
        """Return a function mapping each word to its token ids. Words must not contain spaces. Create one per task."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self.tokenizer()
        # Callers pass each word once, so the model's word cache would only add overhead.
        tokenizer.model._resize_cache(0)
        # Use the space as a separator token so that many words can be encoded in one call and split afterwards.
        tokenizer.add_special_tokens([AddedToken(" ", normalized=False)])
        space_id = tokenizer.token_to_id(" ")

        def encode_words(words: Sequence[str]) -> pa.ListArray:
            lines = (
                " ".join(words[i : i + _WORDS_PER_CALL]) + " "
                for i in range(0, len(words), _WORDS_PER_CALL)
            )
            encoded = (
                tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids
                for line in lines
            )
            ids = np.fromiter(chain.from_iterable(encoded), np.int32)
            end_offsets = np.flatnonzero(ids == space_id) - np.arange(len(words))
            return pa.ListArray.from_arrays(
                pa.array(np.r_[0, end_offsets], pa.int32()), ids[ids != space_id]
            )

        return encode_words


def pack_token_ids(
    ids: np.ndarray, offsets: np.ndarray, id_type: str = "<u4"
) -> pa.Array:
    """Pack the slices of ``ids`` between ``offsets`` into binary values, as little-endian uint32 by default."""
    ids = ids.astype(id_type, copy=False)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )

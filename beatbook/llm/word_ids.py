"""Tokenize batches of text with the ``tokenizers`` library, encoding each distinct word once.

This is many times faster than encoding whole texts, but is correct only for a tokenizer that drops
whitespace, lowercases, and splits letters from punctuation. A probe text checks for this behaviour.
Both encoders return each text's ids packed as 32-bit integers, without adding special tokens.
"""

from array import array
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from beatbook.llm.batches import binary_array, split_words, flatten_text_bytes

Encoder = Callable[[Tokenizer, pa.Array], pa.BinaryArray]

# Latin-1 letters and common trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,;:!?#$%&*"
# Byte-level models map printable bytes to themselves, and the rest to code points from 256 up.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = [
    256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(256)
]


def select_encoder(tokenizer: Tokenizer) -> Encoder:
    """Return :func:`encode_by_word`, or fall back to :func:`encode_whole` if their ids may differ."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(
        token.split() != [token] or not token.strip(_LETTERS + _PUNCTUATION)
        for token in added_tokens
    ):
        return encode_whole
    words = [
        f"{letter}n{letter}{suffix} "
        for letter in _LETTERS
        for suffix in ("", "?!", *_PUNCTUATION)
    ]
    probe = pa.array(
        ["".join([" It's\t\tthe\r\n\x0b\x0c 2nd  (é) ", *words, *added_tokens])]
    )
    encodings_match = encode_by_word(tokenizer, probe).equals(
        encode_whole(tokenizer, probe)
    )
    return encode_by_word if encodings_match else encode_whole


def encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.BinaryArray:
    """Encode each text individually."""
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return pa.array(
        [array("i", encoding.ids).tobytes() for encoding in encodings], pa.binary()
    )


def encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> pa.BinaryArray:
    """Encode each distinct word once, then concatenate the results for each text."""
    words, offsets = split_words(texts)
    data, word_offsets = flatten_text_bytes(
        _encode_distinct(_encode_words, tokenizer, words)
    )
    return binary_array(data, word_offsets[offsets])


def _encode_distinct(
    encode: Encoder, tokenizer: Tokenizer, values: pa.Array
) -> pa.BinaryArray:
    dict_encoded = values.dictionary_encode()
    return encode(tokenizer, dict_encoded.dictionary).take(dict_encoded.indices)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.BinaryArray:
    """Encode each word's letters and trailing punctuation separately, where possible.

    Most words have this form, so case and punctuation variants can reuse the ids of the letters.
    """
    is_simple_word = pc.match_substring_regex(
        words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
    )
    letters = pc.if_else(
        is_simple_word, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), ""
    )
    remainder = pc.if_else(is_simple_word, pc.utf8_ltrim(words, _LETTERS), words)
    prefix_ids = _encode_distinct(_encode_letters, tokenizer, letters)
    return pc.binary_join_element_wise(
        prefix_ids, _encode_distinct(encode_whole, tokenizer, remainder), b""
    )


def _encode_letters(tokenizer: Tokenizer, runs: pa.Array) -> pa.BinaryArray:
    """Pass lowercase letter runs directly to the model; they need no normalising or pre-tokenizing."""
    tokenize = tokenizer.model.tokenize
    packed_ids = []
    for run in runs.to_numpy(zero_copy_only=False):
        symbols = (
            run
            if run.isascii()
            else run.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        )
        packed_ids.append(
            array("i", [token.id for token in tokenize(symbols)]).tobytes()
        )
    return pa.array(packed_ids, pa.binary())

"""Byte-level BPE encoding and decoding with bounded memory per text.

Encoding works as a transducer: the text is read piece by piece, and within a
piece tokens are emitted as soon as no later byte can change them.  How many
bytes must be seen beyond a token for that, the sufficient lookahead, follows
from the merge list alone.  Decoding feeds the tokens' bytes to an incremental
UTF-8 state machine.
"""

import codecs
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space as the splitting rule sees it (Unicode White_Space).
_SPACE = r"\t-\r \x85\xa0  -     　"
#: The split of byte-level BPE: contractions, words, numbers, other signs, white space.
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
                      rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: A space before a visible character always starts a piece.
UNIT = regex.compile(rf" (?=[^{_SPACE}])")
#: A space that more white space or the end of the text follows; texts without it split at every space.
WIDE_SPACE = re.compile(rf" (?:[{_SPACE}]|\Z)")

#: Units remembered per Python worker; the memory starts afresh when it is full.
REMEMBERED = 500_000


def byte_of_character():
    """The printable stand-in characters of byte-level vocabularies, with their bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(c): b for c, b in zip([*printable, *range(256, 256 + len(others))], printable + others)}


class BytePairCodec:
    """Encoder and decoder for one vocabulary: ids with their bytes, and merges in order."""

    def __init__(self, token_bytes, merges, special):
        """``token_bytes``: id -> bytes; ``merges``: (left id, right id, merged id) by rank;
        ``special``: text -> id of tokens recognised as such inside texts."""
        self.token_bytes = token_bytes
        self.id_of_byte = {b[0]: i for i, b in token_bytes.items() if len(b) == 1}
        self.rank = {(a, b): r for r, (a, b, _) in enumerate(merges)}
        self.merged = [merged for _, _, merged in merges]
        self.special = special
        self.special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.lookahead = sufficient_lookahead(merges, token_bytes)
        self.known = {}

    @classmethod
    def from_json(cls, content):
        """From the text of a tokenizer description in JSON with a byte-level BPE model."""
        described = json.loads(content)
        byte_of = byte_of_character()
        vocabulary = described["model"]["vocab"]
        token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        merges = []
        for pair in described["model"]["merges"]:
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            merges.append((vocabulary[a], vocabulary[b], vocabulary[a + b]))
        special = {t["content"]: t["id"] for t in described.get("added_tokens", [])}
        token_bytes.update((i, t.encode()) for t, i in special.items())
        return cls(token_bytes, merges, special)

    def _merged(self, data):
        """Tokens of a short run of bytes: the first of the lowest-ranked pairs merges, again and again."""
        tokens = [self.id_of_byte[b] for b in data]
        rank_of, never = self.rank.get, len(self.merged)
        ranks = [rank_of(pair, never) for pair in zip(tokens, tokens[1:])]
        while ranks:
            best = min(ranks)
            if best == never:
                break
            i = ranks.index(best)
            tokens[i:i + 2] = [self.merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((tokens[i - 1], tokens[i]), never)
            if i < len(ranks):
                ranks[i] = rank_of((tokens[i], tokens[i + 1]), never)
        return tokens

    def _encode_piece(self, data):
        """Tokens of one piece; a long one is read through a window that slides by stable tokens."""
        window = 2 * self.lookahead
        if len(data) <= window:
            return self._merged(data)
        out, start = [], 0
        while start + window < len(data):
            stable = start + self.lookahead
            for token in self._merged(data[start:start + window]):
                if start + len(self.token_bytes[token]) > stable:
                    break
                out.append(token)
                start += len(self.token_bytes[token])
        return out + self._merged(data[start:])

    def _encode_unit(self, unit):
        """Tokens of a space and what follows it; words are remembered without the signs after them."""
        if unit[1:].isalpha():
            return tuple(self._encode_piece(unit.encode("utf-8")))
        out = []
        for piece in PIECE.findall(unit):
            out += self.known.get(piece[1:]) if piece[0] == " " and piece[1:] in self.known \
                else self._encode_piece(piece.encode("utf-8"))
        return tuple(out)

    def encode(self, text):
        """The ids of a text as an array."""
        if self.special_pattern is None:
            return self._encode_plain(text)
        parts = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                parts.append(np.array([self.special[part]], dtype=np.int32))
            elif part:
                parts.append(self._encode_plain(part))
        return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, np.int32), *parts])

    def _encode_plain(self, text):
        first, *units = text.split(" ") if WIDE_SPACE.search(text) is None else UNIT.split(text)
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        known, long = self.known, {}
        for unit in set(units).difference(known):
            (known if len(unit) <= 64 else long)[unit] = self._encode_unit(" " + unit)
        of_unit = (lambda unit: long.get(unit) or known[unit]) if long else known.__getitem__
        return np.fromiter(chain(self._encode_unit(first), chain.from_iterable(map(of_unit, units))), np.int32)

    def decode(self, ids, step=1 << 16):
        """The text of ids; a state machine joins characters whose bytes lie in several tokens."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        bytes_of = self.token_bytes.__getitem__
        parts = [machine.decode(b"".join(map(bytes_of, ids[i:i + step]))) for i in range(0, len(ids), step)]
        return "".join(parts) + machine.decode(b"", True)


def sufficient_lookahead(merges, token_bytes):
    """Bytes that must follow a token before it is final, from the merge list.

    Two texts that differ only from some byte on can differ in tokens to the
    left of it: a token t just before the difference may merge with what
    follows in one text alone, which moves the difference left by t's length.
    The next such move needs a merge of higher rank whose right part starts
    with t.  The longest chain of such moves bounds how far back a later byte
    can reach; one longest token more covers the token being read.
    """
    left_part = {}
    reach = {}
    furthest = 0
    for left, right, merged in merges:
        beyond, part = 0, right
        while part is not None:
            beyond = max(beyond, reach.get(part, 0))
            part = left_part.get(part)
        moved = len(token_bytes[left]) + beyond
        reach[left] = max(reach.get(left, 0), moved)
        furthest = max(furthest, moved)
        left_part.setdefault(merged, left)
    return furthest + max(map(len, token_bytes.values()))


#: Rows that are encoded before their ids are handed on; a whole Arrow batch of ids would take more memory than the vocabulary.
_ROWS = 500
_codecs = {}


def _codec(shared):
    """One codec per Python worker and vocabulary."""
    key = hash(shared.value)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec.from_json(shared.value)
    return _codecs[key]


def _slices(batches):
    """The rows of all batches, a few at a time."""
    for rows in batches:
        for start in range(0, len(rows), _ROWS):
            yield rows.iloc[start:start + _ROWS]


def _vocabulary(spark, path):
    """Broadcast a tokenizer file's text; its size is the vocabulary's, whatever the data's."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def with_token_ids(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of a text column as array<int>.

    ``tokenizer`` is the path of a byte-level BPE description in JSON, readable
    where the query is built.  Special tokens written out in a text get their
    own ids; none are added.  A null or empty text has no ids.
    """
    shared = _vocabulary(docs.sparkSession, tokenizer)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared)
        for texts in _slices(batches):
            yield texts.map(lambda t: codec.encode(t or ""))

    return docs.withColumn(into, encode(docs[text]))


def with_token_count(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of token ids of a text column, 0 for a null text; see ``with_token_ids``."""
    shared = _vocabulary(docs.sparkSession, tokenizer)

    @F.pandas_udf("int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared)
        for texts in batches:
            yield pd.Series([len(codec.encode(t or "")) for t in texts], dtype="int32")

    return docs.withColumn(into, count(docs[text]))


def with_decoded_text(docs: DataFrame, tokenizer: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of a column of token ids, special tokens included; null ids give an empty text."""
    shared = _vocabulary(docs.sparkSession, tokenizer)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared)
        for rows in _slices(batches):
            yield rows.map(lambda r: codec.decode([] if r is None else r.tolist()))

    return docs.withColumn(into, decode(docs[ids]))


def with_round_trip(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add a struct of a text's token ids and the text decoded from them, each text being encoded once.

    A null or empty text has no ids and an empty decoded text.
    """
    shared = _vocabulary(docs.sparkSession, tokenizer)

    @F.pandas_udf("ids array<int>, decoded string")
    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(shared)
        for texts in _slices(batches):
            ids = [codec.encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                "decoded": pd.Series([codec.decode(row.tolist()) for row in ids], dtype=object)})

    return docs.withColumn(into, there_and_back(docs[text]))

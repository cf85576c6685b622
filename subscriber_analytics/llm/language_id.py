"""Tell the language of texts by how well they compress.

Every language gets a raw zstandard dictionary made of sample texts.  A text is
compressed with each dictionary, and the language with the smallest result
wins.  A long text is compressed in pieces that each start afresh with the
dictionary, so all its parts count alike.  Two results that lie close together
say little, so such a text can be rejected.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import give_back_memory

#: The sample: up to so many texts of each language, the first so many characters of each.
SAMPLE_TEXTS = 128
SAMPLE_CHARS = 600
DICTIONARY_BYTES = 64_000
#: A piece and the dictionary together fit the compressor's window of 128 KB.
PIECE_BYTES = 32_000
#: Results that differ by less than this share of the second-best are too close to call.
MIN_MARGIN = 0.002
UNKNOWN = "und"

#: Only letters and spaces take part; bytes of non-ASCII characters stay.
_LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
#: Short matches, found with small tables: loading a dictionary costs more than a short text itself.
_MATCHING = {"window_log": 17, "hash_log": 14, "chain_log": 15, "search_log": 3, "min_match": 3, "target_length": 32,
             "strategy": zstandard.STRATEGY_LAZY, "write_content_size": 0}


def _letters(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace").translate(_LETTERS)


def sample_dictionaries(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
                        lang_col: str = "lang") -> dict[str, bytes]:
    """Make a dictionary for each language of the rows where ``train`` holds.

    The sample is bounded by ``SAMPLE_TEXTS`` and ``SAMPLE_CHARS`` for each
    language and does not depend on the order of rows.  Rows without a language
    or text are left out.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("order"), F.col(text_col).alias("text"))
    rows = rows.where(train & F.col("lang").isNotNull() & F.col("text").isNotNull())
    drawn = rows.groupBy("lang", F.pmod("order", F.lit(SAMPLE_TEXTS)).alias("part")).agg(F.min("order").alias("order"))
    texts = rows.join(F.broadcast(drawn.select("lang", "order")), ["lang", "order"])
    found: dict[str, list[bytes]] = {}
    for row in texts.select("lang", "order", F.substring("text", 1, SAMPLE_CHARS).alias("text")).orderBy("lang", "order", "text").collect():
        found.setdefault(row.lang, []).append(_letters(row.text))
    return {lang: b" ".join(parts)[:DICTIONARY_BYTES] for lang, parts in found.items()}


def language_of(dictionaries: dict[str, bytes]) -> Callable[[Column], Column]:
    """A column function: text to ``(lang, score, rejected)``.

    ``score``, from 0 to 1, is the share by which the smallest result lies below
    the second.  ``rejected`` tells that it is under ``MIN_MARGIN``, or that the
    language is ``und``, as for a null text, one without letters, or when no
    language was learned.  With a single learned language the score is 1.  Ties
    go to the language that sorts first.
    """
    compressors: dict[str, zstandard.ZstdCompressor] = {}

    def compressor(lang: str) -> zstandard.ZstdCompressor:
        if lang not in compressors:
            matching = zstandard.ZstdCompressionParameters(**_MATCHING)
            own = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(compression_params=matching)
            compressors[lang] = zstandard.ZstdCompressor(dict_data=own, compression_params=matching)
        return compressors[lang]

    def size(lang: str, pieces: list[bytes]) -> int:
        return sum(len(compressor(lang).compress(piece)) for piece in pieces)

    def classify(text: str | None) -> dict:
        if not dictionaries or text is None or not any(map(str.isalpha, text)):
            return {"lang": UNKNOWN, "score": 0.0, "rejected": True}
        letters = _letters(text)
        pieces = [letters[at:at + PIECE_BYTES] for at in range(0, len(letters), PIECE_BYTES)]
        sizes = sorted((size(lang, pieces), lang) for lang in dictionaries)
        score = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return {"lang": sizes[0][1], "score": score, "rejected": score < MIN_MARGIN}

    @F.arrow_udf("lang string, score double, rejected boolean")
    def classified(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])
        found = pa.array((classify(text.as_py()) for text in texts), kind)
        give_back_memory()
        return found

    return classified

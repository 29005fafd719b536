"""Language identification by compression: the language whose sample text helps most to compress a text wins."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bound of the fitting sample: so many texts per language, and so many characters of each.
TEXTS_PER_LANGUAGE = 60
CHARS_PER_TEXT = 1000
#: Texts are compressed in independent pieces, so that the dictionary counts as much at their end as at their start.
PIECE_BYTES = 8192
#: Goes before every piece: blanks compress well, so that even short texts are compressed and not stored as they are.
FILLER = b" " * 32
#: A lead over the runner-up of less than this share of the size is too narrow to accept.
MIN_MARGIN = 0.001

UNKNOWN = "und"
PREDICTION = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])
LETTER = regex.compile(r"\p{L}")
MATCHING = dict(window_log=17, hash_log=16, chain_log=16, search_log=4, target_length=16, min_match=4,
                strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_dict_id=False)


def fit_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang",
                     texts_per_language: int = TEXTS_PER_LANGUAGE,
                     chars_per_text: int = CHARS_PER_TEXT) -> dict[str, bytes]:
    """One raw-content dictionary per language, from a bounded sample of the labelled rows.

    The sample takes, per language, the texts with the smallest hash, each once, and a slice from
    inside each. Rows without text or language are passed over; without labelled rows the result is empty.
    """
    spot = F.floor(F.length("text") / 3).cast("int") + 1
    rows = (labelled.select(F.col(lang).alias("lang"), F.lower(F.col(text)).alias("text"))
            .filter("lang is not null and length(text) > 0")
            .select("lang", F.xxhash64("text").alias("h"),
                    F.substring(F.col("text"), spot, F.lit(chars_per_text)).alias("slice")))
    order = Window.partitionBy("lang").orderBy("h", "slice")
    # Copies of one text share a rank, so they take one place in the sample.
    sample = (rows.withColumn("n", F.dense_rank().over(order)).filter(F.col("n") <= texts_per_language)
              .select("lang", "n", "slice").distinct().orderBy("lang", "n"))
    slices: dict[str, list[str]] = {}
    for row in sample.toLocalIterator():
        slices.setdefault(row["lang"], []).append(row["slice"])
    return {name: " ".join(parts).encode() for name, parts in slices.items()}


def predict_language(text: Column | str, dictionaries: dict[str, bytes],
                     min_margin: float = MIN_MARGIN) -> Column:
    """A struct (lang, score, accepted) for every text.

    ``score`` is the winner's lead over the runner-up as a share of the runner-up's size, from 0 to 1.
    A lead below ``min_margin`` is not accepted, though ``lang`` still names the winner; ties go to the
    first name. Null texts, texts without any letter and an empty set of languages give ``und``, score 0,
    not accepted. Whole texts are read, whatever their length.
    """
    names = sorted(dictionaries)

    @F.arrow_udf("struct<lang:string,score:double,accepted:boolean>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coders = [zstandard.ZstdCompressor(
            compression_params=zstandard.ZstdCompressionParameters(**MATCHING),
            dict_data=zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for name in names]

        def one(value: str | None) -> dict:
            if not names or value is None or not LETTER.search(value):
                return {"lang": UNKNOWN, "score": 0.0, "accepted": False}
            data = value.lower().encode()
            pieces = [FILLER + data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
            sizes = [sum(len(coder.compress(piece)) for piece in pieces) for coder in coders]
            best = min(range(len(names)), key=sizes.__getitem__)
            rest = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
            score = 1 - sizes[best] / rest
            return {"lang": names[best], "score": score, "accepted": score >= min_margin}

        for batch in batches:
            yield pa.array([one(value.as_py()) for value in batch], type=PREDICTION)

    return predict(F.col(text) if isinstance(text, str) else text)

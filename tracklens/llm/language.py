"""Language identification by compression: a text belongs to the language whose samples help most to shorten it."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Texts are compressed in pieces of this many bytes, so that a long text leans on the samples, not on itself.
PIECE = 1500
# Matches from four letters on, searched greedily: related words share little more than that.
SEARCH = {"min_match": 4, "strategy": zstandard.STRATEGY_GREEDY}


class Compressors:
    """One compressor per language, each with several raw-content dictionaries of that language's samples.

    Sizes are whole bytes; adding them up over the dictionaries tells short
    texts apart.
    """

    def __init__(self, samples: dict[str, list[bytes]]):
        self.languages = sorted(samples)
        self.compress = []
        for language in self.languages:
            own = []
            for sample in samples[language]:
                dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                settings = zstandard.ZstdCompressionParameters.from_level(
                    3, dict_size=len(sample), source_size=PIECE, write_content_size=False, write_dict_id=False, **SEARCH
                )
                dictionary.precompute_compress(compression_params=settings)
                own.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress)
            self.compress.append(own)

    def sizes(self, text: str) -> list[int]:
        """Compressed size of the text by language. Short texts use all dictionaries, long ones take them in turn."""
        data = text.lower().encode("utf-8", "replace")
        pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
        if len(pieces) == 1:
            return [sum(len(one(data)) for one in own) for own in self.compress]
        return [sum(len(own[i % len(own)](piece)) for i, piece in enumerate(pieces)) for own in self.compress]


def identify(samples: dict[str, list[bytes]], narrow: float):
    """A column function text -> (lang, score, sure)."""

    @F.pandas_udf("lang string, score double, sure boolean")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = Compressors(samples)
        for texts in batches:
            rows = []
            for text in texts:
                if not text or not model.languages or not any(map(str.isalpha, text)):
                    rows.append(("und", 0.0, False))
                    continue
                ranked = sorted(zip(model.sizes(text), model.languages))
                margin = 1 - ranked[0][0] / ranked[1][0] if len(ranked) > 1 else 1.0
                rows.append((ranked[0][1], min(1.0, margin / (2 * narrow)), margin >= narrow))
            yield pd.DataFrame(rows, columns=["lang", "score", "sure"])

    return best


def language_samples(documents: DataFrame, usable: Column, texts: int, dictionaries: int, size: int) -> dict[str, list[bytes]]:
    """Dictionaries of each language: ``texts`` labelled documents, dealt over the dictionaries, ``size`` bytes each.

    The documents are chosen by a hash of their id; only ids and languages are
    sorted for that, and then the chosen texts are read. Each gives three pieces,
    from its start, middle and end, and equal ones count once.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        documents.where(usable & F.col("lang").isNotNull())
        .select("doc_id", "lang")
        .withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= texts)
    )
    ids = [row.doc_id for row in chosen.collect()]
    piece = dictionaries * size // texts // 3
    pieces = [F.expr(f"substring(text, 1 + int(greatest(0, length(text) - {piece}) * {part}), {piece})") for part in (0, 0.5, 1)]
    sampled = F.when(F.length("text") > 3 * piece, F.concat_ws(" ", *pieces)).otherwise(F.col("text"))
    rows = (
        documents.where(F.col("doc_id").isin(ids) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("doc_id", "lang", sampled.alias("text"))
        .distinct()
        .orderBy("lang", "doc_id", "text")
        .limit(2 * len(ids) + 1)
        .collect()
    )
    found: dict[str, list[bytes]] = {}
    for row in {(row.lang, row.text): row for row in rows}.values():
        found.setdefault(row.lang, []).append(row.text.lower().encode())
    return {
        lang: [b"\n".join(part)[-size:] for i in range(dictionaries) if (part := own[i::dictionaries])]
        for lang, own in found.items()
    }


def identify_language(
    documents: DataFrame,
    usable: Column | None = None,
    narrow: float = 0.02,
    texts: int = 300,
    dictionaries: int = 3,
    size: int = 60_000,
) -> DataFrame:
    """Add lang_pred, score and sure to the documents' own columns.

    Learns from documents with a language for which ``usable`` holds, at most
    ``texts`` per language. A language that leads the next by less than
    ``narrow`` of its compressed size is named but not sure. Null texts, and
    texts without a letter, are ``und`` with score 0. Language, source and id
    take no part in a prediction.
    """
    kept = documents.select("doc_id", "text", "lang", "source", "n_chars")
    samples = language_samples(kept, F.lit(True) if usable is None else usable, texts, dictionaries, size)
    found = kept.withColumn("_found", identify(samples, narrow)("text"))
    return found.select(
        *kept.columns, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"), "_found.sure"
    )

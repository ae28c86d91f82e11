"""Language identification by compression.

Each language has a dictionary of sample text.  A text compresses best with the
dictionary of the language it is written in, so the smallest output names the
language and the lead over the runner-up says how sure that is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")
_CHUNK_BYTES = 1024
# In labelled texts at least half, mostly over 95 %, of all runs of three bytes occur in the dictionaries; in random
# letters about a quarter do.  One labelled text in 300 has a smaller lead than this: those that repeat one word.
MIN_FAMILIAR, MIN_LEAD, SHORT_BYTES = 0.6, 0.003, 50


def _letters(text: str) -> bytes:
    """The text's words in lower case, without digits and punctuation, which all languages share."""
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "replace")


def train_dictionaries(labelled: DataFrame, texts_per_language: int = 1000,
                       chars_per_text: int = 100) -> dict[str, bytes]:
    """A sample of text for each language in ``labelled`` (``text``, ``lang``), most frequent language first.

    The sample is bounded: ``texts_per_language`` distinct texts, chosen by hash,
    give one excerpt of ``chars_per_text`` characters each.  Excerpts are short so
    that passages quoted in several languages don't speak for one of them.  Rows
    without a language or a letter are left out.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = F.xxhash64("text")
    start = F.pmod(order, F.greatest(F.length("text") - chars_per_text, F.lit(1))).cast("int") + 1
    sample = labelled.select("lang", F.substring("text", start, F.lit(chars_per_text)).alias("text"), order.alias("_order"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("_order", "text"))
    rows = sample.distinct().withColumn("_place", place).where(F.col("_place") <= texts_per_language).collect()
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    texts: dict[str, list[bytes]] = {lang: [] for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))}
    for row in sorted(rows, key=lambda r: r["_place"]):
        texts[row["lang"]].append(_letters(row["text"]))
    return {lang: b" ".join(parts) for lang, parts in texts.items()}


def _compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    """One compressor per language, set to find matches as short as four bytes: most words are short."""
    made = {}
    for lang, content in dictionaries.items():
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, dict_size=len(content), source_size=_CHUNK_BYTES, min_match=4,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=0)
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=settings)
        made[lang] = zstandard.ZstdCompressor(dict_data=data, compression_params=settings)
    return made


def classify(text: str | None, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, float]:
    """Language, score from 0 to 1 and lead over the runner-up in output bytes per input byte.

    The whole text is compressed, in chunks small enough that the dictionary and
    not the text's own beginning decides how well each one does.
    """
    data = _letters(text) if text else b""
    if not compressors or not data:
        return UNDETERMINED, 0.0, 0.0
    chunks = [data[i:i + _CHUNK_BYTES] for i in range(0, len(data), _CHUNK_BYTES)]
    sizes = sorted(((sum(len(c.compress(chunk)) for chunk in chunks), lang) for lang, c in compressors.items()),
                   key=lambda found: found[0])
    best, lang = sizes[0]
    score = 1.0 / sum(2.0 ** -min(size - best, 1000) for size, _ in sizes)
    lead = (sizes[1][0] - best) / len(data) if len(sizes) > 1 else 1.0
    return lang, score, lead


def language_of(text: str | Column, dictionaries: dict[str, bytes]) -> Column:
    """``struct<lang, score, lead>`` of a text column.

    A NULL text, one without a letter, or an empty set of dictionaries gives ``und``
    with score 0.  Equal sizes go to the more frequent language.
    """
    @F.pandas_udf("lang string, score double, lead double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(dictionaries)
        for texts in batches:
            yield pd.DataFrame([classify(t, compressors) for t in texts], columns=["lang", "score", "lead"])

    return identify(text)


def _byte_triples(data: bytes) -> np.ndarray:
    """A number below 2^24 for each run of three bytes, the spaces around the text included."""
    codes = np.frombuffer(b" " + data + b" ", np.uint8).astype(np.int32)
    return codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]


def is_clear(text: str | Column, dictionaries: dict[str, bytes], min_lead: float = MIN_LEAD,
             min_familiar: float = MIN_FAMILIAR) -> Column:
    """Whether the language of a text column is beyond doubt; never NULL.

    It isn't for texts that are NULL or hold no letter, those of which less than
    ``min_familiar`` is known from the dictionaries, such as random letters or an
    unknown script, and those with a narrow lead over the runner-up.  The lead asked
    for is ``min_lead`` for each byte past the first ``SHORT_BYTES``: texts
    of a few words are too short to show one.
    """
    @F.pandas_udf("boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = _compressors(dictionaries)
        known = np.zeros(1 << 24, bool)
        for content in dictionaries.values():
            known[_byte_triples(content)] = True

        def clear(text: str | None) -> bool:
            data = _letters(text) if text else b""
            if not data or known[_byte_triples(data)].mean() < min_familiar:
                return False
            lang, _, lead = classify(text, compressors)
            return lang != UNDETERMINED and lead * len(data) >= min_lead * (len(data) - SHORT_BYTES)

        for texts in batches:
            yield pd.Series([clear(text) for text in texts], dtype="bool")

    return judge(text)


def accepted_languages(documents: DataFrame, dictionaries: dict[str, bytes], min_lead: float = MIN_LEAD,
                       min_familiar: float = MIN_FAMILIAR) -> DataFrame:
    """The documents whose language is clear, as ``is_clear`` says, with all their columns."""
    return documents.where(is_clear("text", dictionaries, min_lead, min_familiar))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    dictionaries = train_dictionaries(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), language_of("text", dictionaries).alias("_found")).select(
        "doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"),
        F.col("_found.lead").alias("lead"))

"""Language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    length,
    lit,
    min_by,
    pmod,
    substring,
    when,
    xxhash64,
)

from rollscore.llm.batches import make_text_udf

UNDETERMINED = "und"
# Training sample limits: excerpts per language and characters per excerpt.
MAX_EXCERPTS = 256
EXCERPT_CHARS = 400
# More distinct labels than this suggests bad input, such as the wrong column, and raises an error.
MAX_LANGUAGES = 1000
# A prediction is rejected unless it saves at least this fraction of the runner-up's bytes.
MIN_MARGIN = 0.01

# Compress in chunks; otherwise a long text would match its own content instead of the dictionary.
_CHUNK_BYTES = 4096
_COMPRESSION_LEVEL = 7
# Without compressible padding, a short text is stored uncompressed regardless of the dictionary.
_PADDING = bytes(64)
# ASCII digits and punctuation say more about a text's layout than about its language.
_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double>"


@dataclass(frozen=True)
class LanguageModel:
    """A zstandard raw-content dictionary for each language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        excerpts: int = MAX_EXCERPTS,
        excerpt_chars: int = EXCERPT_CHARS,
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``, skipping rows with no label or no letters.

        The sample is bounded: texts are hashed into ``excerpts`` buckets per language, and each
        bucket keeps one excerpt. It is independent of ids and row order, and duplicates count once.
        """
        digest = xxhash64("text")
        start = (
            pmod(F.hash("text"), greatest(length("text") - excerpt_chars, lit(1))) + 1
        )
        excerpt = substring("text", start, excerpt_chars).cast("binary")
        sample = (
            labelled.where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
            .select("lang", digest.alias("digest"), excerpt.alias("excerpt"))
            .groupBy("lang", pmod("digest", lit(excerpts)))
            .agg(min_by("excerpt", "digest"))
            .take(MAX_LANGUAGES * excerpts + 1)
        )
        texts_by_lang = defaultdict(list)
        for language, _, text in sorted(sample):
            texts_by_lang[language].append(_normalize_text(text).encode())
        if len(texts_by_lang) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        return cls(
            {language: b" ".join(texts) for language, texts in texts_by_lang.items()}
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` for a column of full texts."""
        return make_text_udf(partial(_predict, self.dictionaries), _PREDICTION_SCHEMA)(
            text
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected``, scoring rows independently.

    The score, from 0 to 1, is the relative reduction in compressed size over the runner-up. A
    single-language model is compared with compression without a dictionary. Rows scoring below
    ``min_margin`` are rejected but keep their prediction. Ties resolve to the first label in sort
    order and score 0. Texts that are null or have no letters, and all texts if the model is empty,
    are labelled ``und``, score 0 and are rejected.
    """
    predictions = docs.select("doc_id", model.predict("text").alias("found"))
    rejected = _is_rejected(col("found"), min_margin)
    return predictions.select("doc_id", "found.*", rejected.alias("rejected"))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, leaving other rows unchanged."""
    return docs.where(~_is_rejected(model.predict("text"), min_margin))


def _is_rejected(prediction: Column, min_margin: float) -> Column:
    # Use a single CASE: Spark would split a negated OR into two filters and run the UDF twice.
    is_undetermined = prediction["lang_pred"] == UNDETERMINED
    return when(is_undetermined, lit(-1.0)).otherwise(prediction["score"]) < min_margin


def _predict(
    dictionaries: Mapping[str, bytes], texts: list[bytes]
) -> list[tuple[str, float]]:
    compressors = {
        language: _build_compressor(text) for language, text in dictionaries.items()
    }
    predictions = []
    for text in map(_normalize_text, texts):
        if not compressors or not any(map(str.isalpha, text)):
            predictions.append((UNDETERMINED, 0.0))
            continue
        data = f" {text} ".encode()
        (best_size, language), *others = sorted(
            (_compressed_size(data, compressor), lang)
            for lang, compressor in compressors.items()
        )
        runner_up_size = (
            others[0][0] if others else _compressed_size(data, _build_compressor(b""))
        )
        predictions.append((language, max(1 - best_size / runner_up_size, 0.0)))
    return predictions


def _normalize_text(text: bytes) -> str:
    return (
        b" ".join(text.translate(_LETTERS_ONLY_TABLE).split())
        .decode(errors="replace")
        .lower()
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(data: bytes, compressor: zstandard.ZstdCompressor) -> int:
    chunks = (
        data[start : start + _CHUNK_BYTES]
        for start in range(0, len(data), _CHUNK_BYTES)
    )
    return sum(len(compressor.compress(chunk + _PADDING)) for chunk in chunks)

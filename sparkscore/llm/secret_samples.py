"""Synthetic training data for the secret scanner, for users without labelled samples of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    right,
    sha2,
    split,
    substring_index,
    translate,
    unhex,
    upper,
    xxhash64,
)

from sparkscore.llm.expressions import let

SAMPLE_DOCUMENTS = 1000
PHRASES_PER_DOCUMENT = 8
GENERATED_STRINGS = 4000

# Words commonly used in source code identifiers.
CODE_WORDS = """
abstract access account adapter add address application array async attribute auth backup balance base batch block
body buffer build button by byte cache callback change check child class client column command common component
config connection content context controller copy count create current custom data database debug default delete
description dialog directory display document download drop dynamic element empty enable engine entry error event
exception execute export extension factory field file filter find first folder format frame from function generate
get global graph group handler header helper history http image import index info input instance interface internal
is item job json key label layout length level library limit link list load local lock logger manager map max menu
message method model module name network new next node notify number object of offset open option output package
page parse path payment player policy process product project property provider public query queue read record
remove request resource response result row schema search security server service session set size source start
state status stream string system table task test text thread time to type update user util value view window worker
""".split()


def build_labelled_samples(
    docs: DataFrame, sample_size: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate ``text`` and ``is_random`` rows: digests in common key encodings, and identifiers in common styles.

    Identifiers are built from programming terms and corpus words, so that long words in the corpus's languages are
    not classified as random. Words are sampled from at most ``sample_size`` documents, chosen by a hash of their id.
    """
    ids = docs.sparkSession.range(GENERATED_STRINGS)
    vocabulary = split(lit(" ".join(CODE_WORDS)), " ")
    sampled_words = [
        vocabulary[pmod(xxhash64("id", lit(i)), len(CODE_WORDS))] for i in range(3)
    ]
    phrases = ids.select(concat_ws(" ", *sampled_words).alias("phrase")).union(
        _sample_corpus_phrases(docs, sample_size)
    )
    identifiers = phrases.select(explode(_name_styles(lower("phrase"))), lit(False))
    random_keys = ids.select(
        explode(let(sha2(col("id").cast("string"), 256), _key_encodings)), lit(True)
    )
    return identifiers.union(random_keys).toDF("text", "is_random")


def _sample_corpus_phrases(docs: DataFrame, sample_size: int) -> DataFrame:
    id_hash = xxhash64("doc_id")
    candidate_docs = docs.filter(
        pmod(id_hash, max(docs.count() // (2 * sample_size), 1)) == 0
    )
    phrases = regexp_extract_all(
        "text", lit(r"(?<!\S)[A-Za-z]{2,20} [A-Za-z]{2,20} [A-Za-z]{2,20}(?!\S)"), 0
    )
    phrases_by_doc = candidate_docs.select(
        id_hash.alias("lot"), F.slice(phrases, 1, PHRASES_PER_DOCUMENT).alias("phrases")
    )
    return (
        phrases_by_doc.orderBy("lot", "phrases")
        .limit(sample_size)
        .select(explode("phrases"))
    )


def _name_styles(phrase: Column) -> Column:
    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    digits = pmod(xxhash64(phrase), 10**6).cast("string")
    return array(
        *[join_words(phrase, separator) for separator in ("", "_", "-", "/")],
        *[join_words(initcap(phrase), separator) for separator in ("", "-")],
        join_words(upper(phrase), "_"),
        concat_ws(
            "_",
            substring_index(phrase, " ", 1),
            digits,
            substring_index(phrase, " ", -1),
        ),
        concat_ws(
            "-",
            substring_index(phrase, " ", 1),
            left(digits, lit(4)),
            right(digits, lit(2)),
        ),
    )


def _key_encodings(hex_digest: Column) -> Column:
    base64 = F.base64(unhex(hex_digest))
    alphanumeric = translate(base64, "+/=", "")
    return array(
        hex_digest,
        base64,
        translate(base64, "+/=", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
    )

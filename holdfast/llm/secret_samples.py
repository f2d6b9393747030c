"""Labelled training samples for the secret scanner, for use when no reviewed findings exist."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.documents import SampleLimits

# Common words in variable names, config keys, file names and URLs.
IDENTIFIER_WORDS = """
    abstract access account add address application array async auth backup base batch block body
    box buffer build byte cache call change check class client code column command config
    connection content context controller copy count create current data date debug default delete
    document download element error event exception execute export factory field file filter find
    first format from function get global group handler hash header host http id image import index
    info input instance interface invalid is item java job json key last length level library line
    link list load local log manager map max message method min model module name network new next
    node number object of on option order output package page parameter parse path policy process
    project property provider public query queue read remove request resource response result row
    run schema search security server service session set size source start state status stream
    string system table task test text thread time to type update url user util value version view
    window with worker write xml zone
""".split()

# Identifier formats. Arguments: 1-3 words, 4-6 the same capitalised, 7 a number, 8 a short number.
NAME_STYLES = (
    "%1$s%2$s%3$s",
    "%1$s%5$s%6$s",
    "%4$s%5$s%6$s",
    "%4$s%2$S%6$s",
    "%4$s%5$s%8$s%6$s",
    "%1$S%2$S%3$S",
    "%1$S_%2$S_%3$S",
    "%1$s_%2$s_%3$s",
    "__%1$s_%2$s__",
    "%1$s%8$s_%2$s_%8$s",
    "%1$s-%2$s-%3$s",
    "/%1$s/%2$s/%3$s",
    "%1$s-%7$s/%5$s",
    "%7$s",
)

DEFAULT_SAMPLE = SampleLimits(max_rows=200, max_bytes=2**19)


def _pick_by_hash(options: list, *seed: Column) -> Column:
    choices = F.array(*options) if isinstance(options[0], Column) else F.lit(options)
    return choices[F.pmod(F.hash(*seed), F.lit(len(options)))]


def generate_samples(spark: SparkSession, n: int = 4000) -> DataFrame:
    """Generate ``n`` random strings in common key encodings and ``n`` typical identifiers."""
    row_id = F.col("id")
    hex_digest = F.sha2(row_id.cast("string"), 256)
    base64 = F.base64(F.unhex(hex_digest.substr(1, 60)))
    base62 = F.translate(base64, "+/", "")
    encodings = [
        hex_digest,
        F.upper(hex_digest),
        base64,
        F.translate(base64, "+/", "-_"),
    ]
    encodings += [
        base62,
        F.upper(base62),
        F.lower(base62),
        F.regexp_replace(base62, r"\d", ""),
    ]

    vocabulary = F.split(F.lit(" ".join(IDENTIFIER_WORDS)), " ")
    words = [
        vocabulary[F.pmod(F.hash(row_id, F.lit(i)), F.size(vocabulary))]
        for i in range(3)
    ]
    number = F.pmod(
        F.xxhash64(row_id), _pick_by_hash([10, 100, 10**4, 10**8, 10**16], -row_id)
    )
    parts = [*words, *map(F.initcap, words), number, number % 100]
    identifiers = [F.format_string(style, *parts) for style in NAME_STYLES]

    def build_sample(options: list[Column], is_random: bool) -> Column:
        return F.struct(
            _pick_by_hash(options, row_id).alias("sample"),
            F.lit(is_random).alias("is_random"),
        )

    sample_pair = F.array(
        build_sample(encodings, True), build_sample(identifiers, False)
    )
    return spark.range(n).select(F.inline(sample_pair))


def build_default_samples(
    docs: DataFrame, sample: SampleLimits = DEFAULT_SAMPLE
) -> DataFrame:
    """Union :func:`generate_samples` with words from a ``sample`` of ``docs`` as negative examples.

    Words are added in original and upper case so the model learns the languages of the corpus.
    """
    word_pattern = r"(?<![\w+/-])[A-Za-z][a-z]{3,}(?![\w+/-])"
    matches = F.regexp_extract_all("text", F.lit(word_pattern), 0)
    words = sample.draw(docs).select(F.explode(matches).alias("word")).distinct()
    case_variants = F.explode(F.array("word", F.upper("word"))).alias("sample")
    negative_samples = words.select(case_variants, F.lit(False).alias("is_random"))
    return generate_samples(docs.sparkSession).unionByName(negative_samples)

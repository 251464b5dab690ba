"""Queries that run each operator with default settings on a full table in a data directory."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.llm.bpe_encoding import encode
from passagework.llm.byte_bpe import ByteBpe
from passagework.llm.collocations import score_phrases, top_collocations
from passagework.llm.decontamination import flag_leaks
from passagework.llm.html_extraction import MainTextExtractor
from passagework.llm.jaccard_join import group_near_duplicates
from passagework.llm.license_notices import LICENSE_NAMES
from passagework.llm.license_scan import WORD, LicenseScanner
from passagework.llm.line_dedup import list_boilerplate_lines, remove_boilerplate_lines
from passagework.llm.phrase_joining import join_collocations
from passagework.llm.quality_classifier import FtrlTrainer, QualityModel
from passagework.llm.quality_rules import QualityRules
from passagework.llm.spelling_variants import normalize_spelling, find_spelling_variants
from passagework.llm.substring_dedup import remove_repeated_passages
from passagework.llm.suffix_dedup import remove_repeated_bytes
from passagework.llm.token_counts import TokenRollup, count_tokens
from passagework.session import create_temp_folder
from passagework.sources.datasets import read_parquet

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

MIN_QUALITY_SCORE = 0.7

_WORD = r"'[^\x20\x09-\x0D]+'"
LOWERED_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet(
        spark, f"{data_dir}/{table}.parquet", TABLE_SCHEMAS[table], spread=True
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and tokens by source, language and tokenizer version in a new rollup."""
    rollup = TokenRollup(spark, create_temp_folder(spark, "token-counts"))
    rollup.commit(
        0, count_tokens(read(spark, data_dir, "documents"), ByteBpe.load(spark))
    )
    return rollup.totals()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, ByteBpe.load(spark), packed=True, round_trip=True).select(
        "doc_id",
        F.expr("length(token_ids) DIV 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its language/source rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdicts = QualityRules().verdicts(read(spark, data_dir, "documents"))
    failed_signals = F.array_join("failed_signals", ",").alias("failed_signals")
    return verdicts.select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_signals
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-grams and hash the remaining text."""
    deduped = remove_repeated_passages(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized = F.trim(
        F.regexp_replace("kept_text", r"[\t-\r ](?:(?<! )|[\t-\r ])[\t-\r ]*", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS w FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 18)) AS start,
           unnest([w[i : i + 19] FOR i IN range(1, len(w) - 18)]) AS phrase
    FROM texts),
later AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, start) > 1),
kept AS (
    SELECT doc_id, count(*) AS words, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM later)
    USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(words, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 200-byte substrings and hash the remainder."""
    deduped = remove_repeated_bytes(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to up to 20% of its words."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return flag_leaks(docs, read(spark, data_dir, "benchmark")).drop("text")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in over 2% of the distinct documents from the same source."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate_lines(docs)


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines that appear on over 2% of a source's pages, counting duplicate pages once."""
    lines = list_boilerplate_lines(read(spark, data_dir, "documents"))
    return lines.withColumnRenamed("site", "source")


BOILERPLATE_LINES_SQL = """
WITH pages AS (SELECT DISTINCT [source] AS site, text FROM documents),
lines AS (
    SELECT *, count(*) OVER (PARTITION BY site, page) AS length,
           count(*) OVER (PARTITION BY site, line) AS holders
    FROM (SELECT DISTINCT site, md5(text) AS page, site_pages,
                 trim(unnest(string_split(text, '\n')), ' \t\v\f\r') AS line
          FROM (SELECT *, count(*) OVER (PARTITION BY site) AS site_pages FROM pages))
    WHERE line <> ''),
copied AS (
    SELECT DISTINCT site, line, length, true AS is_copied FROM lines
    QUALIFY bool_and(holders >= 3 AND holders / site_pages > 0.02) OVER (PARTITION BY site, page)),
marked AS (
    SELECT *, 2 * count(is_copied) OVER (PARTITION BY site, page) > length AS is_copy
    FROM lines LEFT JOIN copied USING (site, line, length))
SELECT site[1] AS source, line, count(*) FILTER (NOT is_copy) + max(is_copy::INT) AS pages,
       site_pages
FROM marked GROUP BY site, line, site_pages HAVING pages >= 3 AND pages / site_pages > 0.02"""

TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, '\n') AS parts FROM documents)),
boilerplate AS ({BOILERPLATE_LINES_SQL}),
judged AS (
    SELECT doc_id, l.line, place, pages IS NOT NULL AS goes
    FROM lines l LEFT JOIN boilerplate b
    ON l.source IS NOT DISTINCT FROM b.source AND trim(l.line, ' \t\v\f\r') = b.line)
SELECT doc_id, source,
       if(d.text IS NULL, NULL,
          coalesce(string_agg(line, '\n' ORDER BY place) FILTER (NOT goes), '')) AS text,
       count(place) AS n_lines, count(*) FILTER (goes) AS n_removed_lines
FROM documents d LEFT JOIN judged USING (doc_id) GROUP BY doc_id, source, d.text"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the lowest ID in its near-duplicate cluster."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return group_near_duplicates(docs).drop("text")


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS lowered,
           regexp_extract_all(lowered, {_WORD}) AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([w[i : i + 4] FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM texts WHERE len(w) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (s)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id"""


def is_holdout(doc_id: Column) -> Column:
    """Return whether an ID is in the deterministic 25% holdout split, excluded from training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality classifier on the labels in ``data_dir``, excluding the holdout split."""
    train_labels = read(spark, data_dir, "labels").filter(~is_holdout(F.col("doc_id")))
    return FtrlTrainer().fit(read(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read(spark, data_dir, "documents")
    score = fit_quality_model(spark, data_dir).score(F.col("text")).alias("score")
    scored = docs.select("doc_id", is_holdout(F.col("doc_id")).alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, dropping the site template and other boilerplate."""
    extracted = MainTextExtractor().extract(read(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_template_blocks"
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the documents to its much more frequent canonical spelling, if any."""
    return find_spelling_variants(read(spark, data_dir, "documents"))


def respelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace rare spelling variants in each document with their canonical spellings."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return normalize_spelling(docs, find_spelling_variants(docs))


def build_spelling_groups_sql(relation: str) -> str:
    """Build SQL that groups a relation's spelling variants using single-character deletions."""
    return f"""
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM {relation}
    WHERE length(word) >= 7 GROUP BY word HAVING n >= 2),
gaps AS (
    SELECT word, place, word[: place - 1] || word[place + 1 :] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)),
near AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest)
    WHERE a.word <> b.word
    UNION SELECT word, rest FROM gaps WHERE rest IN (SELECT word FROM words)
    UNION SELECT rest, word FROM gaps WHERE rest IN (SELECT word FROM words)),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS top
    FROM near JOIN words ON other = words.word GROUP BY 1),
forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near, if(top >= 10 * n, best, NULL) AS form,
           if(top >= 10 * n, top, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)),
rooted AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN rooted ON form = rooted.word)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN rooted USING (word)"""


LATIN_WORDS_SQL = f"""(
    SELECT doc_id, unnest(regexp_extract_all({LOWERED_TEXT_SQL}, '[a-zÀ-ÿ]+')) AS word
    FROM documents)"""
SPELLING_GROUPS_SQL = build_spelling_groups_sql(LATIN_WORDS_SQL)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 phrases of two to four words per language by association score."""
    return top_collocations(score_phrases(read(spark, data_dir, "documents")))


TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array({LOWERED_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')), '[^ \x09]+') AS w
    FROM documents),
totals AS (SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang),
counts AS (
    SELECT lang, p, count(*) AS f
    FROM (SELECT lang, unnest([w[i : i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS p
          FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces))
    GROUP BY ALL HAVING f >= 30),
extended AS (
    SELECT lang, p[i : j] AS p, max(f) AS extension
    FROM counts, range(1, 5) starts(i), range(1, 5) ends(j)
    WHERE i < j AND j <= len(counts.p) AND j - i + 1 < len(counts.p) GROUP BY 1, 2),
scored AS (
    SELECT c.lang, c.p, c.f AS a, x.f AS l, y.f AS r, cut::INT AS cut,
           (2000000 * c.f::HUGEINT // (x.f + y.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(p))) AS cut FROM counts) c
    JOIN counts x ON x.lang = c.lang AND x.p = c.p[: cut]
    JOIN counts y ON y.lang = c.lang AND y.p = c.p[cut + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.p ORDER BY score, cut) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score, cut, coalesce(extension, 0) AS extension
FROM (SELECT *, array_to_string(p, ' ') AS phrase FROM scored)
JOIN totals USING (lang) LEFT JOIN extended USING (lang, p)
WHERE 100 * coalesce(extension, 0) < 80 * a QUALIFY rank <= 2000"""


def texts_with_joined_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the words of each collocation with underscores, based on the document's language."""
    docs = read(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return join_collocations(docs, collocations(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions and the labels of its license notices."""
    scanned = LicenseScanner().scan(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    label_cols = {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    return scanned.withColumns(label_cols).drop("text")


def located_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each license notice in the documents with its start and end word offsets."""
    return LicenseScanner().notices(read(spark, data_dir, "documents"))


def texts_without_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove license notices from each document so that a model does not memorize them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return LicenseScanner().remove_notices(docs)


NAMED_LICENSES_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({LOWERED_TEXT_SQL}, '{WORD}') AS w FROM documents),
places AS (
    SELECT doc_id, label,
           unnest([i FOR i IN [i FOR i IN range(len(w)) IF w[i + 1] = name[1]]
                   IF w[i + 1 : i + len(name)] = name]) AS place
    FROM texts, (SELECT string_split(unnest({list(LICENSE_NAMES)}), ' ') AS name,
                        unnest({list(LICENSE_NAMES.values())}) AS label))
SELECT doc_id, any_value(len(w)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id"""

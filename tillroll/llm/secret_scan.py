"""Find secrets in texts and tell live credentials from widely copied examples.

Patterns propose candidates. How many distinct owners hold the same value then
separates them: sample keys of documentation and tutorials turn up with many
owners, while a live credential stays with the one who leaked it. Copies of one
text count as one holder, wherever they were copied to.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import carried, column, written


class Kind(NamedTuple):
    """A kind of secret: its pattern, the group that holds the value, and the least length of that group."""

    name: str
    pattern: str
    group: int
    shortest: int


#: Assigned values, access keys and long hexadecimal strings count as secrets whoever holds them.
CERTAIN = [
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
]
#: Other long strings that mix letters and digits count only while few owners hold them.
BY_OWNERS = [
    Kind("opaque", r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]{0,40}[A-Za-z])(?=[A-Za-z+/_=-]{0,40}[0-9])[A-Za-z0-9+/_=-]{20,}", 0, 20)
]
KINDS = CERTAIN + BY_OWNERS
#: What paths, slugs and identifiers in code are made of: separators, numbers, and words with or without a number.
PLAIN_PART = (
    r"[+/_=-]|(?<![A-Za-z0-9])(?:[0-9]+|[0-9]{0,8}(?:[A-Z]?[a-z]+|[A-Z]+|[a-z]*(?:[A-Z][a-z]{2,})+)[0-9]{0,8})(?![A-Za-z0-9])"
)
#: So many characters besides such parts make an opaque string look like a credential.
LEAST_RANDOM = 16
#: Smallest hashes by which copies of a text are recognised.
TEXT_HASHES = 8
SPAN = "struct<start:int,rank:int,end:int,value:string>"


def spans(text: Column, rank: int) -> Column:
    """(start, rank, end, value) of one kind's matches, leftmost first; characters count as code points.

    The pieces between the matches give their places.
    """
    kind = KINDS[rank]
    pattern = F.lit(kind.pattern)
    parts = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"),
    )

    def add(found: Column, part: Column) -> Column:
        start = found["end"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["value"].alias("value"))
        return F.struct(
            end.alias("end"),
            F.when(F.length(part["value"]) >= kind.shortest, F.concat(found["spans"], F.array(span)))
            .otherwise(found["spans"])
            .alias("spans"),
        )

    none = F.array().cast(f"array<{SPAN}>")
    matched = F.filter(parts, lambda p: p["match"].isNotNull())
    found = F.aggregate(matched, F.struct(F.lit(0).alias("end"), none.alias("spans")), add)["spans"]
    return F.when(text.rlike(kind.pattern), found).otherwise(none)


def looks_random(value: Column) -> Column:
    """Whether a string has the form of a credential, not of a path or slug: mixed characters, or a hyphenated hexadecimal key."""
    mixed = F.length(F.regexp_replace(value, PLAIN_PART, "")) >= LEAST_RANDOM
    return mixed | F.replace(value, F.lit("-"), F.lit("")).rlike("^(?=[0-9]*[a-f])[0-9a-f]{24,}$")


def text_hashes(text: Column) -> Column:
    """The smallest of the hashes of a text's three-word sequences, under several hash functions.

    Near copies have most of them in common, other texts none.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def smallest(w: Column) -> Column:
        hashes = F.transform(w, lambda a, i: F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2)))
        whole = F.slice(hashes, 1, F.greatest(F.size(w) - 2, F.lit(1)))
        return F.transform(
            F.array(whole), lambda h: F.array(*[F.array_min(F.transform(h, lambda x, k=k: F.xxhash64(x, F.lit(k)))) for k in range(TEXT_HASHES)])
        )[0]

    return F.transform(F.array(words), smallest)[0]


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    repository: str = "doc_id",
    owner: str = "source",
    most_owners: int = 1,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``secrets``: (start, end, kind, repositories, owners, live) of each secret, by start.

    ``repositories`` and ``owners`` count the distinct holders of the same
    value in the whole table, and ``live`` says that at most ``most_owners``
    hold it. Near copies of a text count as one owner, the first by name.
    Strings of kind ``opaque`` are listed only if live and of a credential's
    form, and not where they overlap another secret.

    Null and empty texts have no secrets. A null repository or owner counts as
    one more of its kind. Repeated rows each get their own result and count as
    one holder. An input column named ``secrets`` is replaced.
    """
    names = carried(docs, keep, ["secrets", "_row", "_spans", "_repository", "_owner", "_text_hashes"])
    clean = F.coalesce(column(text), F.lit(""))
    found = docs.select(
        *[column(c) for c in names],
        F.monotonically_increasing_id().alias("_row"),
        F.coalesce(column(repository).cast("string"), F.lit("")).alias("_repository"),
        F.coalesce(column(owner).cast("string"), F.lit("")).alias("_owner"),
        clean.alias("_clean"),
        *[spans(clean, i).alias(f"_spans{i}") for i in range(len(KINDS))],
    )
    certain = F.concat(*[F.col(f"_spans{i}") for i in range(len(CERTAIN))])
    opaque = F.filter(
        F.concat(*[F.col(f"_spans{i}") for i in range(len(CERTAIN), len(KINDS))]),
        lambda o: looks_random(o["value"]) & ~F.exists(certain, lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"])),
    )
    found = found.select(*[column(c) for c in names], "_row", "_repository", "_owner", "_clean", F.concat(certain, opaque).alias("_spans"))
    # Written once: the row numbers stay the same in every later step.
    hashes = F.when(F.size("_spans") > 0, text_hashes(F.col("_clean"))).alias("_text_hashes")
    found = written(found.select(*[column(c) for c in names], "_row", "_repository", "_owner", "_spans", hashes), "candidates")
    candidates = found.where(F.size("_spans") > 0).select(
        "_row", "_repository", "_owner", "_text_hashes", F.explode("_spans").alias("span")
    )
    candidates = candidates.withColumn("value", F.xxhash64("span.value"))
    repositories = (
        candidates.groupBy("value", "_repository").agg(F.lit(1).alias("one")).groupBy("value").agg(F.count("*").alias("repositories"))
    )
    # Copies may differ in some of their hashes; the hash that tells the fewest owners apart counts.
    owners = (
        candidates.select("value", "_owner", F.posexplode("_text_hashes").alias("_k", "_hash"))
        .groupBy("value", "_k", "_hash")
        .agg(F.min("_owner").alias("_owner"))
        .groupBy("value", "_k", "_owner")
        .agg(F.lit(1).alias("one"))
        .groupBy("value", "_k")
        .agg(F.count("*").alias("owners"))
        .groupBy("value")
        .agg(F.min("owners").alias("owners"))
    )
    holders = repositories.join(owners, "value")
    kind = F.element_at(F.array(*[F.lit(k.name) for k in KINDS]), F.col("span.rank") + 1)
    judged = (
        candidates.drop("_text_hashes").join(holders, "value")
        .withColumn("live", F.col("owners") <= most_owners)
        .where(F.col("live") | (F.col("span.rank") < len(CERTAIN)))
        .groupBy("_row")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("span.start", "span.rank", "span.end", kind.alias("kind"), "repositories", "owners", "live")
                )
            ).alias("secrets")
        )
    )
    fields = ["start", "end", "kind", "repositories", "owners", "live"]
    plain = F.transform("secrets", lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,repositories:bigint,owners:bigint,live:boolean>>")
    return found.join(judged, "_row", "left").select(*[column(c) for c in names], F.coalesce(plain, none).alias("secrets"))


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping secrets give one mark."""

    def add(done: Column, s: Column) -> Column:
        new = F.concat(done["text"], F.substring(text, done["end"] + 1, s["start"] - done["end"]), F.lit(mark))
        return F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            F.when(s["start"] >= done["end"], new).otherwise(done["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    def rest(done: Column) -> Column:
        return F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text)))

    return F.when(F.size(secrets) == 0, text).otherwise(F.aggregate(secrets, start, add, rest))


def joined_spans(secrets: Column) -> Column:
    """The secrets as kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

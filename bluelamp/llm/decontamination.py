r"""Find documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, units after a number and names turn into typed placeholders, all other
words are compared in lower case. A name is a capitalised word without another one beside it, so that titles
and shouted copies keep their words. Windows of five template tokens are hashed and looked up among the
questions' windows. Where enough of a question stands in one place, what the placeholders stood for must be
exchanged consistently: wherever the question repeats a value, the document must repeat its own.

Each question is also searched with its names as plain words, which finds copies in lower case. Questions
with equal templates are searched as one. A text shorter than a window is compared as a whole.

Rows are told apart by their text alone: equal texts get equal answers, whatever their ids, and a null id is
an id like any other. A null or empty text holds nothing, and a null or empty question is in no text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bluelamp.llm.tables import send_if_small

#: Tokens in a window, and how many of them must be more than placeholders where a question has such windows.
WINDOW, LITERAL = 5, 3
#: Tokens of a question that must be found at least (all of them, if it has fewer).
LEAST = 10
#: Words by which a copy may be longer or shorter in between.
SHIFT = 3
#: Benchmark windows sent to the executors at once (about 30 bytes each).
PART = 1_000_000

UNITS = (
    "mm cm m km in ft yd mi miles mile metres meters metre meter feet inches mg g kg t lb lbs oz grams gram kilograms tons"
    " ml l litres liters s sec seconds min minutes h hours hour days day weeks week months month years year"
    " euro euros dollars dollar pounds cents usd eur gbp percent degrees kmh mph w kw kwh v"
)
#: What separates tokens: white space, punctuation and symbols, but no point or comma inside a number.
_GAP = r"(?:[^\p{L}\p{M}0-9.,]++|[.,](?!(?<=[0-9].)[0-9]))++"

#: Placeholders, as they stand among the hashes of literal tokens.
NUMBER, UNIT, NAME = 1, 2, 3


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _tokens(text: Column) -> Column:
    return F.array_remove(F.split(text, _GAP), "")


def _is_number(token: Column) -> Column:
    return F.ascii(token).between(48, 57)


def _kinds(tokens: Column, names: bool = True) -> Column:
    """Per token its placeholder, or the hash of its lower-case form.

    Of numbers that follow each other, with or without units, only the first is a placeholder.
    """

    def has_capitals(token: Column) -> Column:
        return F.coalesce(F.lower(token) != token, F.lit(False))

    def before(at: Column, back: int) -> Column:
        return F.coalesce(_is_number(F.get(tokens, at - back)), F.lit(False))

    def kind(token: Column, at: Column) -> Column:
        lower = F.lower(token)
        word = F.xxhash64(lower)
        first = ~before(at, 1) & ~before(at, 2)
        own = F.when(_is_number(token), F.when(first, NUMBER).otherwise(word)).when(
            lower == token, F.when(token.isin(UNITS.split()) & before(at, 1), UNIT).otherwise(word)
        )
        if names:
            beside = has_capitals(F.get(tokens, at - 1)) | has_capitals(F.get(tokens, at + 1))
            own = own.when((F.upper(token) != token) & ~beside, NAME)
        return own.otherwise(word)

    return F.transform(tokens, kind)


def _windows(template: Column) -> Column:
    """The hash of every window of a template; of the whole template, if it is shorter."""
    starts = F.when(F.size(template) > WINDOW, F.sequence(F.lit(1), F.size(template) - WINDOW + 1)).otherwise(F.array(F.lit(1)))
    return F.when(F.size(template) > 0, F.transform(starts, lambda at: F.xxhash64(F.slice(template, at, WINDOW))))


def _text_windows(docs: DataFrame) -> DataFrame:
    """``text_key``, ``at`` and ``window`` of every window of ``text``."""
    found = _let(_tokens(F.col("text")), lambda tokens: _let(_kinds(tokens), _windows))
    return docs.select(F.md5("text").alias("text_key"), F.posexplode(found).alias("at", "window"))


def _with_values(rows: DataFrame, names: bool = True) -> DataFrame:
    """``rows`` with their ``text`` as ``parts``: per template token its ``kind`` and, of a placeholder, its ``value``."""

    def part(token: Column, kind: Column) -> Column:
        return F.struct(kind.alias("kind"), F.when(kind.isin(NUMBER, UNIT, NAME), F.lower(token)).alias("value"))

    return rows.withColumn("parts", _let(_tokens(F.col("text")), lambda tokens: F.zip_with(tokens, _kinds(tokens, names), part)))


def index_benchmark(benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The questions' windows (``template``, ``position``, ``window``), and the questions of every ``template``.

    A question counts as two templates if it has names. ``slots`` tells which placeholders of a template stand
    for the same value, and ``total`` how many tokens its windows cover.
    """
    texts = benchmark.select("item_id", "text").where("text IS NOT NULL")
    read = _with_values(texts).unionByName(_with_values(texts, names=False)).where(F.size("parts") > 0)
    kinds = F.col("parts.kind")
    slots = _let(F.col("parts.value"), lambda values: F.transform(values, lambda value: F.array_position(values, value)))
    known = read.select("item_id", kinds.alias("kinds"), slots.alias("slots")).withColumn("template", F.xxhash64("kinds", "slots"))
    questions = known.groupBy("template").agg(
        F.collect_set("item_id").alias("item_ids"), F.any_value("kinds").alias("kinds"), F.any_value("slots").alias("slots")
    ).checkpoint()

    places = questions.select("template", "kinds", F.posexplode(_windows(F.col("kinds"))).alias("position", "window"))
    inside = F.slice("kinds", F.col("position") + 1, WINDOW)
    literal = F.size(F.filter(inside, lambda kind: ~kind.isin(NUMBER, UNIT, NAME)))
    counted = places.select("template", "position", "window", literal.alias("literal"), F.size(inside).alias("length"))
    most = counted.groupBy("template").agg(F.max("literal").alias("most"))
    index = counted.join(F.broadcast(most), "template").where(F.col("literal") >= F.least(F.lit(LITERAL), F.col("most"))).checkpoint()
    totals = index.groupBy("template").agg(F.size(_covered(F.collect_set(F.struct("position", "length")))).alias("total"))
    return index.select("template", "position", "length", "window"), questions.drop("kinds").join(totals, "template").checkpoint()


def _covered(places: Column) -> Column:
    """The template tokens in windows, given the windows' ``position`` and ``length``."""
    return F.array_distinct(
        F.flatten(F.transform(places, lambda place: F.sequence(place["position"], place["position"] + place["length"] - 1)))
    )


def _candidates(docs: DataFrame, index: DataFrame, questions: DataFrame, share: float) -> DataFrame:
    """Texts with enough of a template in one place: ``text_key``, ``template``, ``total`` and the matching ``places``."""
    wanted = index.select("window").distinct().checkpoint()
    parts = max(1, -(-wanted.count() // PART))
    texts = docs.where("text IS NOT NULL").select("text")
    found = [
        _text_windows(texts).join(F.broadcast(wanted.where(F.pmod("window", F.lit(parts)) == part)), "window") for part in range(parts)
    ]
    hits = reduce(DataFrame.unionByName, found).join(F.broadcast(index) if parts == 1 else index, "window")
    shift = F.col("at") - F.col("position")
    near = hits.withColumn("shift", F.explode(F.sequence(shift - SHIFT, shift)))
    place = F.struct("position", "length", "at")
    gathered = near.groupBy("text_key", "template", "shift").agg(F.collect_set(place).alias("places"))
    counted = gathered.withColumn("covered", F.size(_covered(F.col("places")))).join(F.broadcast(questions.select("template", "total")), "template")
    needed = F.greatest(F.least(F.lit(LEAST), F.col("total")), F.col("total") * share)
    return counted.where(F.col("covered") >= needed)


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """``text_key`` (MD5) of every contaminated text, its ``item_ids`` and the largest ``share`` of a question in it."""
    index, questions = index_benchmark(benchmark)
    candidates = _candidates(docs, index, questions, share).checkpoint()
    keys = candidates.select("text_key").distinct().checkpoint()
    keyed = docs.where("text IS NOT NULL").select(F.md5("text").alias("text_key"), "text")
    texts = _with_values(keyed.join(send_if_small(keys), "text_key", "left_semi").dropDuplicates(["text_key"])).drop("text")
    held = candidates.join(texts, "text_key").join(F.broadcast(questions.select("template", "item_ids", "slots")), "template")

    def exchanged(place: Column) -> Column:
        steps = F.sequence(F.lit(0), place["length"] - 1)
        pairs = F.transform(
            steps,
            lambda step: F.struct(
                F.get("slots", place["position"] + step).alias("slot"), F.get(F.col("parts.value"), place["at"] + step).alias("value")
            ),
        )
        return F.filter(pairs, lambda pair: pair["value"].isNotNull())

    checked = held.withColumn("pairs", F.array_distinct(F.flatten(F.transform("places", exchanged))))
    consistent = F.size("pairs") == F.size(F.array_distinct(F.col("pairs.slot")))
    return checked.where(consistent).groupBy("text_key").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        F.max(F.col("covered") / F.col("total")).alias("share"),
    )


def find_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """One row per contaminated row of ``docs``: ``doc_id``, ``item_ids`` and the largest ``share`` of an item.

    A document is contaminated by an item if at least ``share`` of the item's tokens, and ``LEAST`` of them, stand
    in one place with consistently exchanged values. Items without an id aren't listed.
    """
    found = contaminated_texts(docs, benchmark, share).checkpoint()
    keyed = docs.select("doc_id", F.md5("text").alias("text_key"))
    return keyed.join(send_if_small(found), "text_key").select("doc_id", "item_ids", "share")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """``docs`` without the contaminated rows."""
    found = contaminated_texts(docs, benchmark, share).select(F.col("text_key").alias("_text_key")).checkpoint()
    return docs.join(send_if_small(found), F.md5(docs["text"]) == F.col("_text_key"), "left_anti").select(docs.columns)

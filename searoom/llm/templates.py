"""Normalise texts into templates by replacing numbers, names and units with typed placeholders."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Matches a number with its separators, one Japanese or Chinese character, a run of letters, or a unit symbol.
_TOKEN_PATTERN = (
    r"[0-9]++(?:[.,][0-9]++)*+|[\x{3040}-\x{9FFF}]|[\p{L}\p{M}]++|[\p{N}\p{Sc}%°]"
)

# Spelled-out English numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen
""".split()

# Units of length, weight, volume, time and money: symbols and abbreviations, then words pluralised with "s".
_UNIT_SIGNS = "mm cm km ft inch inches foot feet mg kg lb lbs oz ml mph kph $ € £ ¥ % ° percent".split()
_UNIT_WORDS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile gram kilogram
    ounce pound ton liter litre gallon second minute hour day week month year cent dollar euro degree
""".split()

# Common sentence-initial English words, which are not treated as names when capitalised.
_SENTENCE_STARTERS = """
    a an the this that these those he she it we you they his her its their there each every all some
    if then and but or so as at by for from in of on to with after before how what when where which who
    why is are was were do does did can find given let suppose calculate
""".split()


def with_template(texts: DataFrame) -> DataFrame:
    """Replace text with two arrays of equal length: its lower-case `words`, and their `template`.

    Punctuation and spacing are dropped. A name is a capitalised word that is not all capitals.
    """
    units = [*_UNIT_SIGNS, *_UNIT_WORDS, *(f"{word}s" for word in _UNIT_WORDS)]

    def to_template_token(token: Column, word: Column) -> Column:
        starts_with_digit = (word < ":") & (word >= "0")
        is_number_or_unit = starts_with_digit | word.isin(*_NUMBER_WORDS, *units)
        is_name = (
            (token != word)
            & ~word.isin(_SENTENCE_STARTERS)
            & token.rlike(r"^\p{Lu}\p{Ll}")
        )
        return (
            F.when(is_number_or_unit, F.when(word.isin(units), UNIT).otherwise(NUMBER))
            .when(is_name, NAME)
            .otherwise(word)
        )

    return (
        texts.withColumn("text", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0))
        .withColumn("words", F.transform("text", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("text", "words", to_template_token))
        .drop("text")
    )


def is_slot(token: Column) -> Column:
    """Return whether a template token is a placeholder."""
    return token.startswith("<")


def window_match_hash(template_col: str, words_col: str) -> Column:
    """Return a window's match key: the hash of its template.

    A window that is mostly placeholders would match any table of figures or list of names, so its
    words are hashed instead.
    """
    literals = reduce(F.array_remove, (NUMBER, NAME, UNIT), F.col(template_col))
    return F.when(
        2 * F.size(literals) < F.size(template_col), F.xxhash64(words_col)
    ).otherwise(F.xxhash64(template_col))

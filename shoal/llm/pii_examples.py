"""Generate synthetic labelled sentences for training a PII detector when no annotated data is available.

To avoid collecting real PII, values are generated randomly from common formats. The same digit formats appear after
both PII and non-PII cue words, so the model learns to use context.
"""

import string
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each placeholder in a format is replaced with a random character from its alphabet.
ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_SPELLED_EMAILS = [
    "~~~.~~~~ [at] ~~~~~ [dot] ~~~",
    "~~~~#(at)~~~~~.~~",
    "~~~~ at ~~~~~ dot ~~~",
]
_IDENTIFIERS = [
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~~~~~~-~~~-~~~~~~~-20##",
    "~~~~~~~~_~~~~~~_~~~~~_#",
]
_CARDS = [
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "#### ###### #####",
]
_PHONES = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+# (###) ###-####",
    "0## #### ####",
    "+## ### ### ####",
]
_TOKENS = ["%" * 32, "%" * 40, "%" * 64, "#" + "*" * 23, "*" * 39 + "#"]

# Each template is (PII kind or None for non-PII, value formats, cues that may precede the value).
TEMPLATES = [
    ("email", _SPELLED_EMAILS, ["", "mail ", "contact: "]),
    (
        "ip",
        [":".join(["%%%%"] * 8), "%%%%:%%%::%%:%%%%", "fe80::%%%%:%%%:%%%%:%%"],
        ["", "host ", "IP: "],
    ),
    ("card", _CARDS, ["", "", "card ", "Visa: ", "pay with "]),
    ("phone", _PHONES, ["", "", "call ", "Tel: ", "reach me on "]),
    ("phone", ["#" * 10, "#" * 11], ["phone ", "mobile: ", "call me at "]),
    ("national_id", ["###-##-####"], ["", "SSN ", "social security no. "]),
    ("national_id", ["#" * 9, "### ## ####"], ["SSN: ", "passport "]),
    (
        "iban",
        ["^^## #### #### #### #### ##", "^^##^^^^" + "#" * 14, "^^" + "#" * 20],
        ["", "IBAN ", "account: "],
    ),
    (
        "secret",
        _TOKENS,
        ['token = "', "api_key=", "password: ", "Bearer ", "the secret is "],
    ),
    (None, _CARDS, ["order ", "tracking number ", "serial: ", "invoice no. "]),
    (
        None,
        ["###-###-####", "###-##-####", "###.###.####", "^^" + "#" * 20],
        ["part ", "ticket: ", "SKU ", "build "],
    ),
    (
        None,
        ["#" * 7, "#" * 8, "#" * 9, "#" * 10, "#" * 11, "#" * 13, "#" * 21],
        ["", "order ", "timestamp: ", "n = "],
    ),
    (
        None,
        [
            "20##-##-##",
            "19##-20##",
            "##:##:##",
            "20## 20## 20## 20##",
            "## ## ## ##",
            "# ### ### ###",
        ],
        ["", "on "],
    ),
    (
        None,
        ["978-#-##-######-#", "##.#.#####.####", "#." + "#" * 16, "0" * 16],
        ["", "ISBN ", "version ", "x = "],
    ),
    (None, _TOKENS, ["", "commit ", "sha: ", 'checksum = "']),
    (None, _IDENTIFIERS, ["", "id: "]),
]
PREFIXES = [
    "",
    "Thanks again.\n",
    "As agreed, ",
    "We noted the following ",
    "See also (",
    "Weiter mit ",
]
SUFFIXES = [
    "",
    ".",
    " and nothing else.",
    '" was given',
    ", as before",
    "\nNext line",
    ") here",
    "!",
]


def generate_seed_examples(spark: SparkSession, n_examples: int = 6000) -> DataFrame:
    """Generate sentences (``text``) with one value each, and ``spans`` (kind, start, end) marking the PII values."""
    templates = [
        "\t".join([kind or "", fmt, cue])
        for kind, formats, cues in TEMPLATES
        for fmt, cue in product(formats, cues)
    ]
    template = F.split(_choose_by_hash(templates, "case"), "\t")
    parts_df = spark.range(n_examples).select(
        template[0].alias("kind"),
        F.concat(_choose_by_hash(PREFIXES, "opening"), template[2]).alias("before"),
        F.array_join(
            F.transform(F.split(template[1], ""), _fill_placeholder), ""
        ).alias("value"),
        _choose_by_hash(SUFFIXES, "closing").alias("after"),
    )
    span = F.struct(
        "kind",
        F.length("before").alias("start"),
        (F.length("before") + F.length("value")).alias("end"),
    )
    spans = F.when(F.col("kind") != "", F.array(span)).otherwise(F.array())
    return parts_df.select(
        F.concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _choose_by_hash(options: list[str], salt: str) -> Column:
    return F.lit(options)[F.pmod(F.hash("id", F.lit(salt)), F.lit(len(options)))]


def _fill_placeholder(character: Column, place: Column) -> Column:
    alphabets = F.map_from_arrays(
        F.lit(list(ALPHABETS)), F.lit(list(ALPHABETS.values()))
    )
    alphabet = F.coalesce(alphabets[character], character)
    return F.substring(alphabet, F.pmod(F.hash("id", place), F.length(alphabet)) + 1, 1)

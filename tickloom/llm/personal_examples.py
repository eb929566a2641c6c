"""A small synthetic training set for the PII tagger, for teams without labeled data.

Every sentence is generated from the templates below, with random characters for names, numbers and
tokens. In a template, `#` is a digit, `^` an uppercase letter, `~` a lowercase word, `=h` a
hexadecimal digit and `=a` an alphanumeric character. Braces enclose the labeled span.
"""

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.shape_tagger import CUES

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

_TITLES = (
    "Mr.",
    "Mr",
    "Mrs.",
    "Ms.",
    "Dr.",
    "Prof.",
    "Herr",
    "Frau",
    "Madame",
    "Monsieur",
)
_GREETINGS = (
    "Señor",
    "Señora",
    "Dear",
    "Name:",
    "name is",
    "Regards,",
    "Sincerely,",
    "signed",
)
_STREETS = ("Street", "Road", "Avenue", "Lane", "Boulevard", "Drive")
_PII_TEMPLATES = {
    "account": (
        "{~@~.~}",
        "{~.##@~#.~.~}",
        "{~.~@~.~}",
        "{~[at]~.~}",
        "{~(at)~.~}",
        "{@~_~##}",
    ),
    "address": tuple(
        f"{{{number} ^~ {street}}}"
        for number in ("#", "##", "###")
        for street in _STREETS
    ),
    "device": (
        "{###.##.###.##}",
        "{##.###.#.###}",
        "{###.###.##.#}",
        "{" + ":".join(["=h=h"] * 6) + "}",
        "{" + ":".join(["=h=h=h=h"] * 8) + "}",
    ),
    "id_number": (
        "{################}",
        "{####-####-####-####}",
        "card {#### #### #### ####}",
        "{###-##-####}",
        "SSN: {#########}",
        "passport {^########}",
        "account {##########}",
        "IBAN {^^####################}",
    ),
    "person": tuple(
        f"{prefix} {{{name}}}"
        for prefix in _TITLES + _GREETINGS
        for name in ("^~", "^~ ^~")
    ),
    "secret": (
        'token = "{' + "=h" * 40 + '}"',
        'api_key = "{' + "=a" * 32 + '}"',
        "secret: {" + "=h" * 32 + "}",
        "key = '{" + "=a" * 24 + "}'",
        "{password=" + "=h" * 16 + "}",
        "{token=" + "=a" * 24 + "}",
        "{^^^^^#^^##^^^#^^^#^^}",
        "password: {^~##~}",
        "password = {" + "=a" * 12 + "}",
    ),
    "telephone": (
        "{+# (###) ###-####}",
        "{(###) ###-####}",
        "{###-###-####}",
        "{+## ### #######}",
        "call {###-####}",
        "Tel: {#### ######}",
        "phone {##########}",
        "Fax: {###.###.####}",
        "mobile {##### ######}",
    ),
}
# Hard negatives: text that looks unusual but is not PII.
_NON_PII_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#.#",
        "#.#.#",
        "#,###",
        "#,###,###",
        "$##.##",
        "##%",
        "(#)",
    ),
    *(
        "####-##-##",
        "##:##",
        "##/##/####",
        "####-####",
        "### ### ###",
        "######",
        "page ## of ###",
    ),
    *(
        "^~ ^~",
        "^~ ^~ ^~",
        "^^^ ^~ ^~ ^~, ~ #",
        "^^ ^^-^^ #.#",
        "^~ #### ^~ ^~",
        "## ^~ ####",
    ),
    *(
        "~ | ~ | ~",
        "~ = ~",
        '~ = "~"',
        "~-~",
        "~_~",
        "~.~",
        "https://~.~.~/~/####",
        "(c) ####",
    ),
)
_CUE_WORDS = " ".join(CUES.values()).split()
_PLACEHOLDER_PATTERN = re.compile(r"[#^~]|=[ha]")
_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "=h": digits + "abcdef",
    "=a": digits + ascii_letters,
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `text` and `spans`, each with one PII span among filler words."""
    rng, kinds = Random(seed), list(_PII_TEMPLATES)
    rows = [_generate_example(rng, kinds[i % len(kinds)]) for i in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(rows), EXAMPLE_SCHEMA)


def _generate_example(rng: Random, kind: str) -> dict:
    prefix, value, suffix = re.split(
        "[{}]", _fill_template(rng, rng.choice(_PII_TEMPLATES[kind]))
    )
    prefix = " ".join([*_generate_filler_words(rng), prefix])
    suffix = " ".join([suffix + _ending(rng), *_generate_filler_words(rng)])
    if rng.random() < 0.1 and kind != "person":
        prefix = prefix.upper()
        value = value.upper()
        suffix = suffix.upper()
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return {"text": prefix + value + suffix, "spans": [span]}


def _generate_filler_words(rng: Random) -> list[str]:
    """Generate non-PII words, capitalized after a period, with occasional hard negatives."""
    words = []
    for _ in range(rng.randrange(12)):
        cue = rng.choice((str.lower, str.capitalize))(rng.choice(_CUE_WORDS))
        default_template = "^~" if words and words[-1].endswith(".") else "~"
        choices = (
            default_template,
            "^~",
            "^^^^",
            rng.choice(_NON_PII_TEMPLATES),
            f"~ {cue} ~",
        )
        template = rng.choices(choices, (24, 5, 1, 6, 1))[0]
        words.append(_fill_template(rng, template) + _ending(rng))
    return words


def _ending(rng: Random) -> str:
    return rng.choices(("", ".", ",", rng.choice("!?:;*#$%&") * 2), (14, 3, 2, 1))[0]


def _fill_template(rng: Random, template: str) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[0] == "~":
            return "".join(
                rng.choices(ascii_lowercase, k=int(1 + 18 * rng.random() ** 2))
            )
        return rng.choice(_ALPHABETS[placeholder[0]])

    return _PLACEHOLDER_PATTERN.sub(fill_placeholder, template)

"""Synthetic training data to bootstrap the PII model until a team has labelled data of its own.

Each example is a template filled with random characters and surrounded by random words. The model sees only word shapes
and cue words, so only the templates matter. In a template, ``#`` is a digit, ``^`` an uppercase letter, ``%`` a
hexadecimal digit, ``*`` any letter or digit, ``~`` a few lowercase letters, and braces delimit the PII span.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from patientflow.operators.rows import create_local_df

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
SECRET_KEY_TEMPLATES = (
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "*" * 24,
    "*" * 40,
    "~_" + "*" * 32,
)
PII_TEMPLATES = {
    "email": (
        *("{~@~.~}", "{~.~@~.~}", "{~##@~.~.~}", "{^~_~@~-~.~}"),
        *("{~ [at] ~ [dot] ~}", "{~.~ (at) ~ (dot) ~}", "{~ [at] ~.~}", "{~[at]~.~}"),
    ),
    "ip": (
        "{###.###.##.#}",
        "{##.#.###.###}",
        "{###.##.###.##}",
        "{%%%%:%%%:%%%%::%%%%:%%%}",
        "{" + "%%%%:" * 7 + "%%%%}",
    ),
    "card": (
        *("{################}", "card {################}"),
        *(
            "{#### #### #### ####}",
            "{####-####-####-####}",
            "card: {#### ###### #####}",
        ),
    ),
    "phone": (
        *(
            "{+# (###) ###-####}",
            "{+## ## #### ####}",
            "{+###########}",
            "{+#-###-###-####}",
        ),
        *("{(###) ###-####}", "{###-###-####}", "{###.###.####}"),
        *("phone: {##########}", "Tel. {#### ######}", "mobile {##### #####}"),
        *("call {###-####}", "fax: {### ### ####}"),
    ),
    "address": (
        "{### ^~ Street}",
        "{## ^~ Road}",
        "{#### ^~ Avenue}",
        "{# ^~ ^~ Lane}",
        "{## ^~ ^~ Street}",
    ),
    "identifier": (
        *("{###-##-####}", "SSN: {#########}", "passport {^########}"),
        *("IBAN {^^## #### #### #### #### ##}", "{^^" + "#" * 20 + "}"),
    ),
    "name": tuple(
        f"{cue} {{^~ ^~}}"
        for cue in (
            "Mr.",
            "Mr",
            "Mrs.",
            "Ms.",
            "Dr.",
            "Prof.",
            "Dear",
            "name:",
            "name is",
        )
    ),
    "secret": (
        *(
            f'{cue} = "{{{key}}}"'
            for cue in ("token", "secret", "api_key")
            for key in SECRET_KEY_TEMPLATES
        ),
        *(
            f"{cue} {{{key}}}"
            for cue in ("Bearer", "apikey:")
            for key in SECRET_KEY_TEMPLATES
        ),
        *("password: {^~##*~}", "password = '{**********}'", "password: {~####}"),
    ),
}
# Hard negatives: text that resembles the templates above but contains no PII.
NON_PII_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "######",
        "########",
        "##########",
        "############",
        "# ## ###",
        "#### ####",
    ),
    *("#.#", "##.##", "$#,###.##", "#,###,###", "#.##.#", "^^-^^ #.#"),
    *("+##", "(####)", "(###)", "###-###", "####-####"),
    *("####-##-##", "##/##/####", "##.##.####", "##:##", "##:##:##", "## ^~ ####"),
    *(
        "### ^~",
        "#### ^~",
        "# ^~ ^~",
        "## ^~ ^~",
        "#### ^~ ^~",
        "## ^~ ^~ ^~",
        "#### ^~ ^~ ^~",
    ),
    *(
        "version #.#.#",
        "version #",
        "ISBN ###-#-##-######-#",
        "order ##########",
        "invoice ########",
    ),
    *(
        "commit " + "%" * 40,
        "sha1: " + "%" * 40,
        "sha256 " + "%" * 64,
        'md5 = "' + "%" * 32 + '"',
    ),
    *(
        "^~ ^~",
        "^~ ^~ ^~",
        "~. ^~ ^~",
        "^~. ^~ ^~",
        "^^^ ^~ ^~",
        "~: ^~ ^~",
        '~ = "~"',
        "~ = ##",
        "~_~",
        "~#",
        "~-~",
    ),
    *(
        "@~",
        "www.~.~",
        "https://~.~/~/####",
        "~.~",
        "~.~.~",
        "~ @ ##",
        "-",
        "...",
        "|",
        "(~)",
        '"~ ~"',
    ),
    *(
        "name ~",
        "name. ^~",
        "dear ~",
        "dr ~",
        "dr. ^~ ~",
        "ms. ^~ ~",
        "## ms",
        "street",
        "road",
        "lane",
        "## ~ road",
    ),
    *(
        "phone ~",
        "tel ~",
        "call ~",
        "card ~",
        "token ~",
        "secret ~",
        "password ~",
        "passport ~",
        "token = ~()",
    ),
)
# Ordinary words, and words from headings and sentence fragments, which are most easily mistaken for names.
WORD_TEMPLATES = (
    "~",
    "~",
    "~",
    "~",
    "~",
    "~~",
    "~~~",
    "^~",
    "^~~",
    "~,",
    "~.",
    "~~.",
    "^~.",
    "a",
    "of",
    "A",
    "~é",
    "~ü~",
)
CAPITALIZED_WORD_TEMPLATES = (
    "^~",
    "^~",
    "^~.",
    "^~.",
    "^~,",
    "^~~",
    "^~~.",
    "~.",
    "~",
    "It.",
    "Of",
    "A.",
    "~é",
    "é~",
    "~ä~",
)
# Items that are repeated to form lists.
LIST_ITEM_TEMPLATES = (
    *("~", "~~", "word", "phrase", "sentence", "^~", "~,"),
    *("~.~", "~.~.~", "~,~", "^~,~", "^~.~", "~'~", "~-~", "~_~", "~#"),
    *("#", "##", "#.#", "####,"),
)
# Sampling weights for PII, hard negatives, capitalized words and lists, in that order.
TEMPLATE_WEIGHTS = (0.47, 0.3, 0.15, 0.08)
PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(
    spark: SparkSession, *, rows: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and ``spans`` for ``train_tagger``, deterministically for a given seed."""
    rng = random.Random(seed)
    return create_local_df(
        spark, (_generate_example(rng) for _ in range(rows)), EXAMPLE_SCHEMA
    )


def _generate_example(rng: random.Random) -> tuple[str, list[dict]]:
    def fill_placeholder(symbol: str) -> str:
        if symbol == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return rng.choice(PLACEHOLDER_CHARSETS.get(symbol, symbol))

    kind = rng.choice(list(PII_TEMPLATES))
    length = rng.randint(2, 6)
    templates = (
        rng.choice(PII_TEMPLATES[kind]),
        rng.choice(NON_PII_TEMPLATES),
        " ".join(rng.choices(CAPITALIZED_WORD_TEMPLATES, k=2 * length)),
        " ".join([rng.choice(LIST_ITEM_TEMPLATES)] * length**2),
    )
    template = rng.choices(templates, TEMPLATE_WEIGHTS)[0] + rng.choice(
        ("", "", ".", ",")
    )
    prefix, suffix = (
        rng.choices(WORD_TEMPLATES, k=rng.randint(0, 3)) for _ in range(2)
    )
    text = "".join(map(fill_placeholder, " ".join([*prefix, template, *suffix])))
    # Augment some examples with uppercasing, random punctuation after every word, or both.
    noise = rng.random()
    if noise < 0.2:
        text = text.upper()
    if 0.1 < noise < 0.3:
        text = re.sub(
            r"(?= |$)", lambda _: rng.choice("!?#$%&*") * rng.randint(1, 3), text
        )
    spans = (
        [{"kind": kind, "start": text.index("{"), "end": text.index("}") - 1}]
        if "{" in text
        else []
    )
    return text.replace("{", "").replace("}", ""), spans

"""Generate a small synthetic training set for the PII tagger, for users without labelled data.

All values are generated from templates, in which ``#`` is a digit, ``%`` a number below 256, ``&`` a
hexadecimal group and ``~`` a word.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_PII_TEMPLATES = {
    "email": (
        *(
            "~@~.~",
            "~.~@~.~",
            "~.##@~#.~.~",
            "~_~#@~-~.~.~",
            "~+~@~.~",
            "~é~@~.~",
            "~@~ü~.~",
        ),
        *(
            "~ [at] ~ [dot] ~",
            "~.~ (at) ~ (dot) ~",
            "~ [at] ~.~",
            "~[at]~.~",
            "~.~(at)~.~",
        ),
        "~.~ @ ~.~",
    ),
    "ip": (
        "%.%.%.%",
        "%.%.#.%",
        "%.#.#.#",
        "%[.]%[.]%[.]%",
        "&:&:&:&:&:&:&:&",
        "&:&:&::&:&",
    ),
    "card": (
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
        "#" * 16,
    ),
    "phone": (
        *("+# (###) ###-####", "+## ## #### ####", "+## ### #######", "+###########"),
        *(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "#-###-###-####",
            "(##) ####-####",
        ),
        *("0# ## ## ## ##", "0### / #######"),
    ),
}
_NON_PII_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "######",
        "#.#",
        "#.##",
        "#.#.#",
        "#.##.#",
        "v#.#.#",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "##:##:##",
        "####-####",
        "(####)",
    ),
    *(
        "####.#.#.#",
        "##.#.#####.####",
        "#####.#.##.#",
        "#" * 22,
        "#" * 20 + ".#.#.#",
        "#.#.#.#.#",
    ),
    *(
        "#,###",
        "###,###,###",
        "#.###.###",
        "# ### ###",
        "$##.##",
        "+#.#",
        "+##",
        "###-###",
    ),
    *(
        "# # # #",
        "## ## ##",
        "####, ####, ####, ####",
        "###-#-##-######-#",
        "#" * 10,
        "#" * 13,
    ),
    *(
        "~.~",
        "~.~.~",
        "~-~",
        "~'~",
        "~/~",
        "@~",
        "~ @ $#",
        "~#",
        "~##~#",
        "~=&&&",
        "~::~",
    ),
    *("&" * 2, "&" * 5, "&" * 8, "&" * 10, "&&-&-&-&-&&&"),
    *(
        "~ at ~",
        "~ dot ~",
        "[~] ~ [~]",
        "(~) ~",
        "~(~)",
        "https://~.~/~",
        "~ | ~ | ~",
        "~ = ~",
    ),
)
_TRAILING_PUNCTUATION = (*[""] * 10, ".", ".", ",", ",", ":", "?", "!!", "***")


def generate_examples(
    spark: SparkSession, num_examples: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate lines of ``text`` mixing PII with words and non-PII numbers, labelled by ``spans``."""
    rng = random.Random(seed)
    examples = pa.Table.from_pylist(
        [_generate_example(rng) for _ in range(num_examples)]
    )
    return spark.createDataFrame(examples)


def _generate_example(rng: random.Random) -> dict:
    text, spans, prev_value = "", [], ""
    for _ in range(rng.randint(1, 2)):
        kind = rng.choice([*_PII_TEMPLATES, *[None] * len(_PII_TEMPLATES)])
        value = _randomize_case(
            _fill_template(
                rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES)), rng
            ),
            rng,
        )
        # The boundary between values is ambiguous if either has spaces, so insert at least one word.
        for _ in range(rng.randint(bool(prev_value) and " " in prev_value + value, 3)):
            text += (
                _randomize_case(_fill_template("~", rng), rng)
                + rng.choice(_TRAILING_PUNCTUATION)
                + " "
            )
        prev_value = value
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        elif rng.random() < 0.15:
            # Hard negative: tables and spam repeat one format many times, which doesn't make it PII.
            value = " ".join([value] * 8)
        text += value + rng.choice(_TRAILING_PUNCTUATION) + " "
    return {
        "text": text + _fill_template("~ " * rng.randint(0, 3), rng),
        "spans": spans,
    }


def _randomize_case(text: str, rng: random.Random) -> str:
    return rng.choices([text, text.capitalize(), text.upper()], [8, 1, 1])[0]


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randrange(256)),
        "&": lambda: f"{rng.randrange(1 << 16):x}",
        "~": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))),
    }
    return re.sub("[#%&~]", lambda match: generators[match[0]](), template)

"""Synthetic labelled sentences, for training when no annotated data is available.

Each sentence has one random value after a lead-in phrase: either PII or a non-PII number or code in
a similar format. In a template, ``#`` is a digit, ``^`` a digit from 2 to 9, ``%`` a hex digit,
``~`` a lowercase letter, ``!`` an uppercase letter or digit, and ``*`` any letter or digit.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.llm.pii.arrays import nested_literal


class _TemplateFamily(NamedTuple):
    """Templates for one ``kind`` of PII, or for negative examples if ``kind`` is None.

    Alternative templates are separated by ``|``.
    """

    kind: str | None
    leads: str
    shapes: str
    tails: str = "|.|,|?|,####| ~~~"


_PHONE_TEMPLATES = (
    "+1 (###) ###-####|+1-^##-###-####|(^##) ###-####|^##-###-####|^##.###.####|+^# ## #### ####"
    "|+^# # ## ## ## ##|+^###########|0# ## ## ## ##|(0##) #### ####|0###/#######"
)
_BARE_NUMBER_TEMPLATES = "^#########|^########|^##-####|^## ### ###|0##########"
_CARD_TEMPLATES = (
    "################|#### #### #### ####|####-####-####-####|3### ###### #####"
)
_LONG_NUMBER_TEMPLATES = (
    "4############|3##############|6##################|############"
)
_DIGEST_TEMPLATES = "|".join("%" * length for length in (24, 32, 40, 64))
_CODE_TEMPLATES = "|".join("*" * length + "#" for length in (20, 31, 43))
_UUID_TEMPLATE = "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"
_DATE_TEMPLATES = "19##-0^-1#|20##-1#-2#|1#.0^.19##|^/2#/19##|0^/1#/20##"
_AMOUNT_TEMPLATES = "^ ### ###|^#.###.###|^## ### ### ###|^######.##"
_REFERENCE_PREFIXES = (
    "order |invoice no. |tracking number: |serial |ticket |SKU |Rechnung |pedido |item "
)

_TEMPLATE_FAMILIES = (
    _TemplateFamily("phone", "||~#,|call |Tel: |phone number is ", _PHONE_TEMPLATES),
    _TemplateFamily(
        "phone",
        "phone: |call me on |mobile |Telefon |fax |teléfono ",
        _BARE_NUMBER_TEMPLATES,
    ),
    _TemplateFamily(
        "phone",
        "|call ",
        "+1 (###) ###-####|^##-###-####",
        " 1##.##.#.1##| ^#.#.^#.#| 20##",
    ),
    _TemplateFamily("card", "||~#,|card |Visa: |Kreditkarte ", _CARD_TEMPLATES),
    _TemplateFamily(
        "card",
        "card number |credit card: |amex |tarjeta |carte ",
        _LONG_NUMBER_TEMPLATES,
    ),
    _TemplateFamily("ssn", "|SSN |social security number: ", "^##-##-####"),
    _TemplateFamily(
        "ssn", "SSN: |social security no. |taxpayer id ", "^########|^## ## ####"
    ),
    _TemplateFamily(
        "iban",
        "|IBAN |account: |Konto ",
        "DE## #### #### #### #### ##|GB##!!!!##############|NL## !!!! #### #### ##"
        "|FR## #### #### #### #### #### ###|ES######################",
    ),
    _TemplateFamily(
        "birthdate",
        "born on |date of birth: |DOB |geboren am |née le ",
        _DATE_TEMPLATES,
    ),
    _TemplateFamily(
        "ip",
        "|client |IPv6 address ",
        "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%|2001:db8::%%%:%%%%|fe80::%%%%:%%%:%%%%:%%%%",
    ),
    _TemplateFamily(
        "email",
        "|contact |write to ",
        "~~~~~ [at] ~~~~~~ [dot] com|~~~.~~~~##(at)~~~~~.org|~~~~~~ (AT) ~~~ (DOT) ~~~~ (DOT) de",
    ),
    _TemplateFamily(
        "secret",
        'token = "|api_key=|password: |secret |Bearer |"key": "',
        f"{_DIGEST_TEMPLATES}|{_CODE_TEMPLATES}|{_UUID_TEMPLATE}",
        '"||;',
    ),
    _TemplateFamily(
        "secret", "|use |key ", f"AKIA#{'!' * 15}|ghp_#{'*' * 35}|sk-#{'*' * 39}"
    ),
    _TemplateFamily(
        None,
        _REFERENCE_PREFIXES,
        f"{_BARE_NUMBER_TEMPLATES}|^##-###-####|^##-##-####|AB##########",
    ),
    _TemplateFamily(
        None,
        _REFERENCE_PREFIXES,
        f"{_CARD_TEMPLATES}|{_LONG_NUMBER_TEMPLATES}|{_CODE_TEMPLATES}",
    ),
    _TemplateFamily(
        None,
        "|about |n = ",
        f"{_BARE_NUMBER_TEMPLATES}|{_LONG_NUMBER_TEMPLATES}|^######|#.#########",
    ),
    _TemplateFamily(None, "|total |price: $|€ ", _AMOUNT_TEMPLATES, "| EUR"),
    _TemplateFamily(
        None, "|ISBN |isbn: ", "978-#-###-#####-#|978##########|#-###-#####-#"
    ),
    _TemplateFamily(
        None,
        "|on |published |updated: |from ",
        f"{_DATE_TEMPLATES}|19##-20##|20##-0^-1# 1#",
    ),
    _TemplateFamily(
        None,
        "|in |years ",
        "19## 19## 19## 20##|20## 20## 20##|19## 20##|^# ^# ^# ^# ^#",
    ),
    _TemplateFamily(
        None, "|at |timestamp ", "1#:2#:3#|0#:1#:4#:2#|1#########|1############"
    ),
    _TemplateFamily(
        None,
        "|version |build ",
        "1#.#.#####.###|^##.^##.^#.^##|^#.1##.^#.1##|1##.^#.^##.#",
    ),
    _TemplateFamily(
        None,
        "|commit |sha256: |checksum = |md5 |uuid |files/",
        f"{_DIGEST_TEMPLATES}|{_UUID_TEMPLATE}",
    ),
    _TemplateFamily(
        None,
        "|see |name = |blog/",
        "~~~~~-~~~-~~~~~~~-20##-~~~~|~~~~_~~~~~~_v#_~~~~~~~~",
    ),
)

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.digits[2:],
    "%": string.hexdigits[:16],
    "~": string.ascii_lowercase,
    "!": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

_PREFIX_TEMPLATES = (
    "|~~~~ ~~ ~~~~~~ |~~~ ~~~~~~~. |~~~~~ ~~~ ~~~~~~~~ ~~ ~~~~~~~~~ ~~~~, |~~~~~ ##; "
)


def generate_synthetic_examples(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Generate ``num_rows`` deterministic examples with ``text`` and ground-truth ``spans``."""

    def sample_index(size: Column, *salt: Column) -> Column:
        return F.pmod(F.xxhash64("id", *salt), size).cast("int")

    def render_template(name: str, templates: Column) -> Column:
        def fill_placeholder(char: Column, position: Column) -> Column:
            alphabet = nested_literal(_PLACEHOLDER_ALPHABETS, "map<string,string>")[
                char
            ]
            index = sample_index(F.length(alphabet), F.lit(name), position)
            return F.coalesce(F.substring(alphabet, index + 1, 1), char)

        options = F.split(templates, r"\|")
        template = F.get(options, sample_index(F.size(options), F.lit(name)))
        return F.array_join(
            F.transform(F.split(template, ""), fill_placeholder), ""
        ).alias(name)

    families = nested_literal(
        [family._asdict() for family in _TEMPLATE_FAMILIES],
        "array<struct<kind:string,leads:string,shapes:string,tails:string>>",
    )
    family = F.get(families, (F.col("id") % len(_TEMPLATE_FAMILIES)).cast("int"))
    parts = spark.range(num_rows).select(
        family["kind"].alias("kind"),
        render_template("opening", F.lit(_PREFIX_TEMPLATES)),
        render_template("lead", family["leads"]),
        render_template("value", family["shapes"]),
        render_template("tail", family["tails"]),
    )
    start = F.length("opening") + F.length("lead")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts.select(
        F.concat("opening", "lead", "value", "tail").alias("text"),
        F.array_compact(F.array(F.when(F.col("kind").isNotNull(), span))).alias(
            "spans"
        ),
    )

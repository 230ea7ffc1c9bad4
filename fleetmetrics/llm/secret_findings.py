"""Synthetic labelled findings to bootstrap the secret scanner until reviewed ones are available.

Every value is generated from a row number. None is, or ever was, a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.llm.expressions import bind_once
from fleetmetrics.llm.secret_scan import DICTIONARY

# Common variable names for credentials and for harmless values that resemble them.
_SECRET_NAMES = (
    "access_token api_key API_KEY apiKey auth client_secret credentials db_password password pwd "
    "secret secret_key token TOKEN"
).split()
_HARMLESS_NAMES = (
    "card checksum commit digest etag hash id integrity md5 order public_key request_id revision "
    "sha256 uuid version"
).split()
_PROSE = "and as but for from here is it of see so that the then to use was we when with".split()
_SECRET_PATHS = [".env", "config/production.yml", "deploy/run.sh", "settings.py"]
_HARMLESS_PATHS = [
    "CHANGELOG.md",
    "docs/setup.md",
    "examples/app.py",
    "poetry.lock",
    "README.md",
]
_OTHER_PATHS = ["", "blog/2021/post.html", "forum", "notes.txt", "src/main.py", "web"]

# Each template is (prefix types, value types, is_secret). Types are space-separated.
_FINDING_TEMPLATES = [
    ("secret_name", "hexadecimal", True),
    ("secret_name", "random_key issued_key uuid", True),
    ("secret_name", "password", True),
    ("header", "random_key hexadecimal", True),
    ("nothing other_name", "issued_key", True),
    ("url", "password", True),
    ("secret_name", "identifier placeholder placeholder", False),
    ("url", "identifier placeholder", False),
    ("harmless_name", "hexadecimal random_key uuid number", False),
    ("nothing", "hexadecimal uuid number", False),
    ("other_name", "identifier number uuid", False),
    ("nothing", "identifier", False),
]


def generate_synthetic_findings(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Generate training data for ``fit_secret_model``: common credentials and false positives."""
    digest = F.sha2(F.col("id").cast("string"), 512)
    seed_columns = {
        "digest": digest,
        "encoded": F.base64(F.substring(F.unhex(digest), 1, 48)),
        "words": F.array(*(_random_choice(DICTIONARY, f"word {n}") for n in range(4))),
    }
    generators = _prefix_generators() | _value_generators()
    map_args = [
        arg for name, value in generators.items() for arg in (F.lit(name), value)
    ]
    prefix_types, value_types, labels = zip(*_FINDING_TEMPLATES)

    def sample_part(template_types: tuple[str, ...], salt: str) -> Column:
        names = F.split(_random_choice(template_types, "case"), " ")
        return F.col("parts")[F.get(names, _random_index(F.size(names), salt))]

    findings = (
        spark.range(num_rows, numPartitions=1)
        .withColumns(seed_columns)
        .withColumn("parts", F.create_map(map_args))
        .withColumns(
            {
                "lead": sample_part(prefix_types, "lead"),
                "candidate": sample_part(value_types, "value"),
            }
        )
        .withColumn("is_secret", _random_choice(labels, "case"))
    )
    path_for_label = F.when(F.col("is_secret"), _random_choice(_SECRET_PATHS, "path"))
    path_for_label = path_for_label.otherwise(_random_choice(_HARMLESS_PATHS, "path"))
    random_path = _random_choice(
        _SECRET_PATHS + _HARMLESS_PATHS + 3 * _OTHER_PATHS, "path"
    )
    suffix = F.when(F.col("lead").startswith("https"), "@host/")
    suffix = suffix.otherwise(F.regexp_extract("lead", "[\"']?$", 0))
    return findings.select(
        F.when(_random_index(F.lit(4), "place") == 0, path_for_label)
        .otherwise(random_path)
        .alias("path"),
        F.concat_ws(
            " ",
            _random_choice(_PROSE, "first"),
            _random_choice(_PROSE, "second"),
            "lead",
        ).alias("before"),
        "candidate",
        F.concat_ws(" ", suffix, _random_choice(_PROSE, "third")).alias("after"),
        "is_secret",
    )


def _prefix_generators() -> dict[str, Column]:
    separator = _random_choice([' = "', " = '", '="', "=", ": ", '": "'], "sign")
    return {
        "secret_name": F.concat(_random_choice(_SECRET_NAMES, "name"), separator),
        "harmless_name": F.concat(_random_choice(_HARMLESS_NAMES, "name"), separator),
        "other_name": F.concat(_random_choice(_PROSE, "name"), separator),
        "header": F.lit("Authorization: Bearer "),
        "url": F.format_string("https://%s:", F.col("words")[0]),
        "nothing": F.lit(""),
    }


def _value_generators() -> dict[str, Column]:
    words = F.col("words")
    alphanumeric = F.translate("encoded", "+/", "qZ")
    suffix = _random_choice(["", "2", "64", "2024"], "suffix")

    def truncate(text: Column | str, *lengths: int) -> Column:
        return F.left(text, _random_choice(lengths, "length"))

    def randomize_case(text: Column) -> Column:
        return bind_once(
            text, lambda col: _random_choice([col, col, F.upper(col)], "upper case")
        )

    issued_keys = [
        F.concat(
            _random_choice(["ghp_", "sk-", "sk_live_", "xoxb-"], "issuer"),
            truncate(alphanumeric, 24, 36),
        ),
        F.concat(F.lit("AKIA"), F.upper(truncate(alphanumeric, 16))),
        F.concat_ws(
            ".", truncate(alphanumeric, 20), alphanumeric, F.reverse(alphanumeric)
        ),
        F.format_string(
            "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----", alphanumeric
        ),
    ]
    identifiers = [
        F.concat(F.replace(F.initcap(F.concat_ws(" ", words)), F.lit(" ")), suffix),
        F.concat(randomize_case(F.concat_ws("_", F.slice(words, 1, 3))), suffix),
        F.concat(F.array_join(words, "/"), suffix),
        F.concat(F.array_join(words, "-"), suffix),
    ]
    placeholders = [
        F.format_string("${%s_%s}", F.upper(words[0]), F.upper(words[1])),
        F.format_string("<your-%s-here>", words[0]),
        F.repeat(
            _random_choice(["x", "X", "0", "*"], "filler"),
            _random_choice([8, 16, 32, 40], "length"),
        ),
    ]
    return {
        "hexadecimal": randomize_case(truncate("digest", 20, 24, 32, 40, 64)),
        "random_key": truncate(
            _random_choice([F.col("encoded"), alphanumeric], "alphabet"),
            24,
            32,
            40,
            44,
            64,
        ),
        "issued_key": _random_choice(issued_keys, "format"),
        "password": F.concat(
            truncate(alphanumeric, 7, 9, 13), _random_choice(["#4", "$9", "7"], "end")
        ),
        "uuid": F.regexp_replace(
            "digest", "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "number": truncate(F.translate("digest", "abcdef", "738190"), 10, 16, 16, 19),
        "identifier": _random_choice(identifiers, "style"),
        "placeholder": _random_choice(placeholders, "style"),
    }


def _random_index(num_options: Column, salt: str) -> Column:
    """Return a pseudorandom index below ``num_options`` per row, independent for each ``salt``."""
    return F.pmod(F.xxhash64("id", F.lit(salt)), num_options).cast("int")


def _random_choice(options: Sequence, salt: str) -> Column:
    index = _random_index(F.lit(len(options)), salt)
    if all(isinstance(option, str) for option in options):
        return F.get(F.split(F.lit("\n".join(options)), "\n"), index)
    return F.get(F.array(*map(F.lit, options)), index)

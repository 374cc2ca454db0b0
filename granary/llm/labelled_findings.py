"""Made-up credentials and harmless strings in context, labelled by how each was made.

A secret scanner learns from them what real credentials look like in code, settings, addresses and
prose, and what only resembles them: checksums, order numbers, paths, names and placeholders.
None of the credentials is or was in use; all are drawn at random, the same ones every time.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from string import ascii_letters, digits, hexdigits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FINDING = "struct<found: string, before: string, after: string, label: double, id: bigint>"

# Common words of identifiers, paths and placeholders.
DICTIONARY = (
    "about access account admin archive article asset backup build cache change client cloud code config content "
    "data date default demo document download error example export file folder form group home html image import "
    "index issue item library link list local main message model module month name number object order package page "
    "part path photo post product profile project public query release report request resource result sample script "
    "search section server service session setting source state status style system table task temp test text time "
    "title type update upload user value version video view week year password passphrase token secret key your "
    "required optional none null true false string changeme environ self get read"
).split()
_PROSE = "always never please should which their when because keep again with from every under those while often after must still".split()
_MISLEADING = "commit checksum order version example card sha256 hash token secret".split()  # further off, these say little
_PHRASE = "sunflower hunter horse battery correct river monkey winter dragon copper silver garden thunder purple orange tiger".split()


def _cases(draw: random.Random) -> list[tuple[float, Callable[[], str], list[str], list[str]]]:
    """``label, maker of a string, what may stand before it, what may stand after it``."""
    pick, size = draw.choice, draw.randint

    def mixed(least: int, most: int) -> str:
        return "".join(draw.choices(ascii_letters + digits, k=size(least, most)))

    def hashed() -> str:
        return "".join(draw.choices(hexdigits[:16], k=pick([32, 40, 40, 64])))

    def number() -> str:
        return str(size(0, 3000))

    strong = lambda: mixed(1, 5) + pick("!$#%&*()[]{}^~?") + mixed(3, 12)
    simple = lambda: pick(_PHRASE) + pick(["", number()])
    twisted = lambda: pick([*"$&!", ""]) + pick(_PHRASE).translate(str.maketrans("aei", "431")) + pick(["!", "1", "?", "99", ""])
    phrase = lambda: " ".join(draw.choices(_PHRASE, k=3))
    prefixed = lambda: pick(["ghp_", "sk_live_", "AIza", "glpat-", "npm_", "xoxb-", "sk-"]) + mixed(20, 36)
    upper = lambda: pick(["AKIA", "ASIA", ""]) + mixed(16, 16).upper()
    signed = lambda: f"eyJ{mixed(12, 30)}.{mixed(20, 60)}.{mixed(20, 40)}"
    camel = lambda: pick(DICTIONARY) + pick(DICTIONARY).title() + pick(DICTIONARY).title() + number()
    joined = lambda: pick("_--").join([*draw.choices(DICTIONARY, k=3), number()])
    title = lambda: "-".join([*draw.choices(_PROSE + _PHRASE, k=3), number()])
    long_number = lambda: str(size(10**12, 10**16))
    reference = lambda: pick(["${%s}", "$%s", "{{%s}}", "%%(%s)s", "$(%s)"]) % "_".join(draw.choices(DICTIONARY, k=2)).upper()
    call = lambda: pick(["get_", "read_", "os.", "self.", "config."]) + "_".join(draw.choices(DICTIONARY, k=2)) + pick(["()", "", "(name)", "[key]"])
    uuid = lambda: f"{hashed()[:8]}-4a1b-{hashed()[:12]}"

    names = ["password", "Password", "passwd", "PWD", "passphrase", "token", "api_key", "API-KEY", "secret", "secret_key", "access_key"]
    tight = [f"{n}{s}" for n in names for s in ("=", ' = "', '": "', "='", " = ", ': "')]
    loose = [f"{n}: " for n in names]
    quoted = [t for t in tight if t[-1] in "\"'"]
    bearer = ["Authorization: Bearer ", "authorization: token ", "Authorization: Basic ", 'authorization": "Bearer ']
    address, hosts = ["postgres://app:", "https://user:", "ftp://backup:", "mysql://admin:"], ["@db.example/main", "@host", "@10.0.0.1:5432"]
    prose, ends = ["we used ", "he wrote ", "", "this is ", "found ", "see (", "with "], [" for the upload", " on it", "", ".", ", and"]
    hashes = ["commit ", "sha256: ", "checksum ", "md5 ", "etag ", "digest sha256:", "hash ", "sha1=", "revision of commit "]
    numbered = ["order ", "phone ", "card ", "call ", "no. ", *prose]
    paths, rests = ["/home/", "img/", "https://host.example/", "C:\\", "www.", "see /"], ["/index", ".png", "", ".html", "/"]
    values = ['"', "'", "", "&page=2", " ", "\n"]
    return [
        *[(1.0, make, tight + loose, values) for make in (hashed, lambda: mixed(12, 40), strong, prefixed, twisted)],
        *[(1.0, make, tight, values) for make in (simple, upper)],
        (1.0, phrase, quoted, ['"', "'"]),
        *[(1.0, make, address, hosts) for make in (strong, simple, twisted, lambda: mixed(6, 20))],
        *[(1.0, make, bearer, ["", '"', "\n", " "]) for make in (lambda: mixed(16, 40), signed, hashed)],
        *[(1.0, make, prose, ends) for make in (lambda: mixed(20, 40), prefixed, upper, signed, hashed)],
        *[(0.0, make, tight + loose, values) for make in (reference, call, lambda: pick(DICTIONARY))],
        *[(0.0, lambda: pick(_PROSE + _PHRASE), loose, ends)] * 2,
        *[(0.0, hashed, hashes, ends)] * 3,
        *[(0.0, make, numbered, ends) for make in (long_number, lambda: f"{number()}-{long_number()}")],
        *[(0.0, make, prose, ends) for make in (joined, camel, title)],
        *[(0.0, make, paths, rests) for make in (joined, title, lambda: f"{pick(DICTIONARY)}/{joined()}")],
        (0.0, uuid, ["uuid ", "guid: ", "version "], ends),
    ]


def labelled_findings(spark: SparkSession, per_case: int = 150) -> DataFrame:
    """``found, before, after, label, id``: ``per_case`` examples of every kind, 1 for credentials."""
    draw, rows = random.Random(7), []
    for label, make, before, after in _cases(draw) * per_case:
        opening = f"{draw.choice(_PROSE)} {draw.choice(draw.choice([_PROSE, DICTIONARY[:100], _MISLEADING]))} "
        rows.append({"found": make(), "before": (opening + draw.choice(before))[-40:], "after": draw.choice(after), "label": label, "id": len(rows)})
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<{FINDING}>")))

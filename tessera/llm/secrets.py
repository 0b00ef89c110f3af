"""Credentials in documents, with false alarms removed by a random forest.

A pattern finds every long string that could be a key or a token, and every value that a secret word
introduces; most are hashes, ids, names and words. Each is described by its length, its kinds of characters,
how much of it dictionary words cover, the path of its file and the words around it. The forest is trained on labelled findings and then written out as
a column expression, so documents are scanned in place, in one pass of built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SECRET_WORDS = (
    r"(?i:secret.?key|token|secret|passw(?:or[dt]|d)?|passphrase|pwd|api.?key|access.?key|private.?key|auth(?:orization|entication)?|bearer|credential|signature)"
)
#: Such a word as a whole part of a name: ``authToken`` has one, ``author`` and ``AUTHOR`` have none.
NAMED = rf"{SECRET_WORDS}s?(?![a-z])(?!(?<=[A-Z])[A-Z])"
#: A name with a secret word, whatever its length, and the sign between it and its value, or a quote that follows directly.
SETTING = rf"((?<![\w.\-])(?>[\w.\-]*?({NAMED}))[\w.\-]*+[\"']?\]?[ \t]*+(?:(?:[=:]{{1,2}}+>?+|>)[ \t]*+|(?:(?<=[ \t])|\([ \t]*+)(?=[\"'])))"
SCHEME = r"(?:(?i:bearer|basic) ++)?+"
#: The value: all that is between quotes, or all up to a space or the next setting.
QUOTED = "|".join(rf"({q}{SCHEME})((?:\\.|[^{q}\\\n])++)(?={q})" for q in "\"'")
PLAIN = rf"([\"']?{SCHEME})((?:[^\s\"'&;,)\]}}<]|[&;,)\]}}<](?![\s\"'&;,)\]}}<./]|$|[\w.\-]+=))++)"
#: The lines of a private key up to its end mark, or all that are left of them where the mark is missing.
KEY_BLOCK = r"(-----BEGIN [A-Z ]*+(?<=PRIVATE KEY|PRIVATE KEY BLOCK)-----)((?:[^\-]++|-(?!----))++(?=-----END)|(?:\s*+[A-Za-z0-9+/]{16,}+={0,2}+)++)"
#: Sixteen or more characters of keys, tokens, hashes and paths, and base64's padding.
LONG = r"(?<![A-Za-z0-9+/_\-.])(?=[+/_\-.]*[A-Za-z0-9])[A-Za-z0-9+/_\-.]{16,}(?:={1,2}(?![\w+/=]|[\"']\w))?"
#: All candidates, and how the groups before, of and in a value are numbered.
CANDIDATE = f"{KEY_BLOCK}|{SETTING}(?:{QUOTED}|{PLAIN})|({LONG})"
BEFORE, WORD, VALUE = "$1$3$5$7$9", "$4", "$2$6$8$10$11"
#: Words that names, placeholders and paths are made of.
DICTIONARY = (
    "access account admin api app auth build cache change changeme class client code com commit config content copy count data "
    "database date default demo dev dummy example fake file final foo function group hash here home html http image index insert "
    "item json key lib line link list local log main master message model module name number object page path password "
    "placeholder private prod product project public python release replace report request sample script secret server service "
    "session site source src string style system table temp template test text time title token type update url user value "
    "version view web word xxxx your"
)
PLAIN_WORDS = r"(?i)(commit|sha-?\d*|hash|checksum|digest|md5|uuid|guid|version|revision|build|etag|integrity|blob|order|invoice|page|release)"
TRIAL_PATHS = r"(?i)(^|[/_.\-])(tests?|fixtures?|examples?|samples?|docs?|mocks?|demo)([/_.\-]|$)"
#: Calls, variables and fields to fill in, which stand where a value would.
EXPRESSION = r"^[$<{%*(\[]|^[A-Za-z_][\w.]*[(\[]|^[a-z_]+(\.[a-z_]+)+$|^\W*$"
#: Characters on each side of a finding that are searched for the words above.
NEIGHBOURS = 48
#: Findings, each with the text up to the next, that have as many characters together: none has fewer than three.
PIECES = NEIGHBOURS // 3
REDACTED = "[SECRET]"


def describe(value: Column, before: Column, after: Column, path: Column) -> Column:
    """What the forest knows of a finding: an array of numbers."""
    length = F.length(value).cast("double")
    near_before, near_after = F.right(before, F.lit(NEIGHBOURS)), F.left(after, F.lit(NEIGHBOURS))
    assigned = r"[\w.\-]*[\"']?\s*[=:>]\s*(bearer |basic )?[\"']?$"
    kinds = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    covered = length - F.length(F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY.split(), key=len, reverse=True)), ""))
    is_true = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return F.array(
        length,
        F.regexp_count(value, F.lit(kinds)) / length,
        F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(32.0)),
        F.regexp_count(value, F.lit("[0-9]")) / length,
        covered / length,
        F.regexp_count(value, F.lit("[^A-Za-z0-9]")) / length,
        F.regexp_count(value, F.lit("[AEIOUYaeiouy]")) / length,
        F.regexp_count(value, F.lit(r"\s")) / length,
        is_true(value.rlike(EXPRESSION)),
        is_true(path.rlike(TRIAL_PATHS)),
        is_true(near_before.rlike(NAMED)),
        is_true(near_before.rlike(PLAIN_WORDS)),
        is_true(near_before.rlike("[=:]\\s*[\"']?$")),
        is_true(near_before.rlike(f"{NAMED}{assigned}|PRIVATE KEY( BLOCK)?-----$")),
        is_true(near_before.rlike(rf"{PLAIN_WORDS}[\w.\-]*\W*$")),
        is_true(near_after.rlike(r"(?i)^\W*(example|placeholder|test|dummy)")),
    )


def made_up_findings(spark: SparkSession, rows: int = 6000, seed: int = 7) -> DataFrame:
    """Labelled findings to train on where a project has none of its own: value, before, after, path, is_secret.

    Half are random keys and passwords where a program would set them, and private keys of several lines; the
    others are hashes, ids, names, placeholders and long numbers in their usual places, lines of certificates,
    and words, numbers and expressions after a secret word.
    Keys in tests and documentation are secrets too, placeholders there are not. None of them was ever valid.
    """
    table = spark.range(rows)

    def once(column: Column) -> Column:
        """The column by a name, so that what is made of it does not repeat its expression."""
        nonlocal table
        name = f"part{len(table.columns)}"
        table = table.withColumn(name, column)
        return F.col(name)

    drawn = lambda salt: F.sha2(F.concat_ws("-", F.lit(str(seed)), F.col("id").cast("string"), F.lit(salt)), 256)
    pick = lambda salt, *options: F.element_at(F.array(*[o if isinstance(o, Column) else F.lit(o) for o in options]), F.pmod(F.xxhash64("id", F.lit(salt), F.lit(seed)), F.lit(len(options))).cast("int") + 1)
    size = once(pick("size", 20, 24, 32, 40, 40, 48, 64))
    hexadecimal = once(F.left(drawn("hex"), size))
    mixed = once(F.left(F.translate(F.base64(F.unhex(F.concat(drawn("a"), drawn("b")))), "+/=\r\n", "xyz"), size))
    key = once(pick("key", hexadecimal, hexadecimal, mixed, F.concat(F.lit("AKIA"), pick("letters", F.upper(F.left(drawn("id"), F.lit(16))), F.translate(F.left(drawn("id"), F.lit(16)), "0123456789abcdef", "QWERTYUIOPASDFGH"))), F.translate(mixed, "0123456789", "QzXkVbJwRt")))
    setting = once(pick("set", 'token = "', 'api_key: "', "secret=", 'password = "', "Authorization: Bearer ", "access_key=", "'private_key': '", "auth_token: ", 'TOKEN = "', 'OAUTH2_CLIENT_SECRET="', "S3_SECRET_ACCESS_KEY=", 'export API_V2_AUTH_TOKEN="'))
    naming = once(pick("name", "commit ", "sha256:", 'checksum = "', "md5 ", 'etag: "', "revision ", "integrity=", "build-id: ", "blob ", "in version "))
    prose = once(pick("prose", "and then ", "the number ", "see ", "of ", "was paid with ", "at "))
    uuid = once(F.regexp_replace(F.left(drawn("uuid"), F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"))
    mark, count = pick("sep", "_", "-", "/", "."), (F.col("id") % 1000).cast("string")
    first, last = pick("first", "your", "release", "python3", "test", "example", "user"), pick("last", "here", "final", "value", "index.html", "name")
    name = once(F.concat(first, mark, pick("middle", "api_key", "password", "lib", "token", "session", "report"), mark, last, mark, count))
    number = once(F.left(F.translate(drawn("digits"), "abcdef", "012345"), F.lit(16)))
    real, trial = pick("path", "src/config.py", "app/settings.yml", ".env", "deploy/run.sh", "notes", None), pick("trial", "tests/test_login.py", "docs/setup.md", "examples/client.js")
    finding = lambda value, before, path, is_secret: F.struct(value.alias("value"), before.alias("before"), F.lit('" then').alias("after"), path.alias("path"), F.lit(is_secret).alias("is_secret"))
    line = lambda salt: F.left(F.translate(F.base64(F.unhex(F.concat(drawn(salt), drawn(salt + "+")))), "=\r\n", ""), F.lit(64))
    block = once(F.concat(F.lit("\n"), F.array_join(F.slice(F.array(*[line(f"line{i}") for i in range(8)]), F.lit(1), pick("lines", 2, 4, 8)), "\n"), F.lit("\n")))
    begin = pick("begin", "-----BEGIN PRIVATE KEY-----", "-----BEGIN RSA PRIVATE KEY-----", "-----BEGIN OPENSSH PRIVATE KEY-----")
    sign = lambda salt: pick(salt, "&", "!", "#", "$", "@", "%", "*", "?", "-", "_", "^", "+")
    password = once(F.concat(F.left(mixed, pick("head", 3, 5, 7, 9)), sign("sign"), F.substring(F.base64(F.unhex(drawn("tail"))), 3, 4), pick("end", F.lit(""), sign("last"))))
    spoken = lambda salt: once(F.regexp_replace(F.translate(F.left(drawn(salt), pick(salt, 3, 4, 6, 9, 12)), "0123456789abcdef", "bcdfghklmnprstvw"), "(.)(.)?(.)?", "$1e$2ra$3io"))
    word = once(pick("case", spoken("word"), spoken("word"), F.initcap(spoken("word")), F.upper(spoken("word"))))
    long_word = once(F.concat(spoken("long"), pick("joint", "", "", "-", "/", "."), F.lit("tionering"), spoken("longer")))
    said = once(pick("said", word, F.concat_ws(" ", word, spoken("second"), spoken("third")), *[F.lit(w) for w in ("None", "null", "true", "false", "str", "string", "required", "changeme", "your-password", "the", "word")]))
    code = once(pick("code", F.concat(F.lit("get_"), word, F.lit("(user")), F.concat(F.lit("self."), spoken("word")), F.concat(F.lit("${"), word, F.lit("}")), F.concat(F.lit("<your-"), spoken("word"), F.lit(">")), F.lit("os.environ["), F.lit("********"), F.concat(F.lit("$"), F.upper(spoken("word")))))
    secret = finding(key, F.concat(prose, setting), pick("where", real, real, trial), 1.0)
    chosen = finding(password, F.concat(prose, setting), pick("where", real, real, trial), 1.0)
    private = finding(block, begin, real, 1.0)
    others = [
        finding(pick("key", hexadecimal, mixed), naming, real, 0.0),
        finding(uuid, pick("uuid", "id=", "uuid: ", "request ", 'session = "'), real, 0.0),
        finding(name, pick("any", setting, prose), real, 0.0),
        finding(number, pick("card", prose, "order "), real, 0.0),
        finding(name, setting, trial, 0.0),
        finding(said, setting, real, 0.0),
        finding(code, setting, real, 0.0),
        finding(pick("few", count, F.left(number, F.lit(5))), setting, real, 0.0),
        finding(long_word, pick("near", prose, F.lit("the token "), F.lit("a secret and "), setting), real, 0.0),
        finding(pick("own", "OAUTH2_CLIENT_SECRET", "S3_SECRET_ACCESS_KEY", "API_V2_AUTH_TOKEN"), pick("line", "\n", "export ", prose), real, 0.0),
        finding(once(F.concat_ws(" ", F.initcap(spoken("given")), F.concat(F.initcap(spoken("family")), pick("born", "", "", "2019", "1987")))), pick("by", "Author: ", '"author": "', "by ", "Authors: "), real, 0.0),
        finding(once(F.concat(*[F.initcap(spoken(part)) for part in ("camel", "case", "name")], F.lit("Encoding"))), pick("kind", "Tokenization: ", "Tokenizer: ", prose, 'class="'), real, 0.0),
        finding(line("certificate"), pick("certificate", F.concat(line("above"), F.lit("\n")), F.lit("-----BEGIN CERTIFICATE-----\n")), real, 0.0),
    ]
    return table.select(F.inline(F.array(pick("class", *[secret] * (len(others) - 6), *[chosen] * 3, private, *others))))


def train_forest(findings: DataFrame, trees: int = 24, depth: int = 6, seed: int = 7) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings, with the columns of :func:`made_up_findings`.

    Missing texts count as empty. There must be findings of both kinds.
    """
    text = lambda name: F.coalesce(name, F.lit(""))
    described = describe(text("value"), text("before"), text("after"), text("path"))
    rows = findings.where(F.length("value") > 0).select(array_to_vector(described).alias("features"), F.col("is_secret").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows)


def forest_score(model: RandomForestClassificationModel, features: Column) -> Column:
    """Share of the forest's trees that take a finding for a secret, as an expression over its numbers."""

    def grow(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(features[split.featureIndex()] <= split.threshold(), grow(node.leftChild())).otherwise(grow(node.rightChild()))

    votes = F.array(*[grow(tree._call_java("rootNode")) for tree in model.trees])
    return F.aggregate(votes, F.lit(0.0), lambda total, vote: total + vote) / len(model.trees)


def scan_secrets(documents: DataFrame, model: RandomForestClassificationModel, path: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Find credentials in every whole ``text`` of ``documents`` and blank them out.

    The result has all rows and columns with ``findings``, all candidates in order (value, score from 0 to 1
    and is_secret), and ``redacted``, the text with ``[SECRET]`` for each secret; input columns of these names
    are replaced. The column ``path``, if there is one, holds the documents' file paths, not names of
    collections, and may hold nulls. A text without secrets stays as it is, and a null text stays null, with no
    findings.
    """
    text = F.coalesce("text", F.lit(""))
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ("findings", "redacted")]
    place = F.lit("") if path is None else F.coalesce(F.col(f"`{path}`").cast("string"), F.lit(""))
    # Each candidate is set off by marks that its text cannot hold: what is before it, its secret word if it has one, itself.
    mark = F.concat(F.lit("<"), F.md5(text), F.lit(">"))
    marked = lambda pattern, *parts: F.regexp_replace(text, F.lit(pattern), F.concat(*[c for part in parts for c in (F.lit(part), mark)]))
    told = F.when(text.rlike(SECRET_WORDS), marked(CANDIDATE, BEFORE, WORD, VALUE)).otherwise(marked(LONG, "", "", "$0"))
    third = lambda parts, k: F.filter(parts, lambda part, i: i % 3 == k)

    def judge(cut: Column, near: Column, value: Column, i: Column) -> Column:
        first = F.greatest(i + 2 - PIECES, F.lit(1))
        before = F.array_join(F.slice(near.tails, first, i + 2 - first), "")
        after = F.array_join(F.slice(near.heads, i + 2, F.lit(PIECES)), "")
        # The word that names a value counts as next to it, however far away it stands.
        word = F.get(cut.words, i)
        before = F.when(word != "", F.concat(before, F.lit(" "), word, F.lit("="))).otherwise(before)
        score = _once(describe(value, before, after, place), lambda x: forest_score(model, x))
        return _once(score, lambda score: F.struct(value.alias("value"), score.alias("score"), (score >= threshold).alias("is_secret")))

    def blank(cut: Column, findings: Column) -> Column:
        shown = F.transform(findings, lambda f, i: F.concat(F.get(cut.around, i), F.when(f.is_secret, F.lit(REDACTED)).otherwise(f.value)))
        redacted = F.concat(F.array_join(shown, ""), F.element_at(cut.around, -1))
        return F.struct(findings.alias("findings"), F.when(F.exists(findings, lambda f: f.is_secret), redacted).alias("redacted"))

    def scan(cut: Column) -> Column:
        found_at = lambda i: F.coalesce(F.get(cut.found, i), F.lit(""))
        tails = F.transform(cut.around, lambda part, i: F.right(F.concat(found_at(i - 1), part), F.lit(NEIGHBOURS)))
        heads = F.transform(cut.around, lambda part, i: F.left(F.concat(part, found_at(i)), F.lit(NEIGHBOURS)))
        findings = _once(F.struct(tails.alias("tails"), heads.alias("heads")), lambda near: F.transform(cut.found, lambda value, i: judge(cut, near, value, i)))
        return _once(findings, lambda findings: blank(cut, findings))

    cut = lambda parts: F.struct(third(parts, 2).alias("found"), third(parts, 1).alias("words"), third(parts, 0).alias("around"))
    scanned = documents.select(*rest, F.col("text").alias("_text"), _once(F.split(told, mark, -1), lambda parts: _once(cut(parts), scan)).alias("_scan"))
    return scanned.select(*rest, "_scan.findings", F.coalesce("_scan.redacted", "_text").alias("redacted"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it, also for every item of a list."""
    return F.transform(F.array(value), use)[0]

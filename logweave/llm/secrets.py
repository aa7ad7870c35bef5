"""Finding credentials in documents, with a random forest that removes false positives.

Every long run of letters and digits is a candidate, and so is every value that is assigned to a name
like "password", stands in a URL or after ``-u`` as the password of a user, or follows "password is", whatever its
length and characters. Commit ids, placeholders, checksums, record numbers and the
like look much the same, so a forest judges each candidate by its length, its changes between kinds
of characters, the dictionary words in it, the path of the document and the words before and after it.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.materialize import checkpointed
from logweave.sources.files import read_table

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# Runs without a digit count if their case changes back and forth.
MIXED_CASE = re.compile(r"(?:[a-z]+[A-Z]+){3}")
# A name with a credential word in it, then = or : and a value, in quotes or up to the next space.
# Short words count only where a part of the name begins and ends, so "author" and "monkey" do not.
_ASSIGNED_NAME = (r"(?:passw|passphrase|passcode|pwd|secret|token|credential|bearer|authorization|"
                  r"(?-i:(?<![A-Za-z])|(?=[A-Z]))(?:api|auth|key|private|pass)(?-i:(?![a-z])))"
                  r"[\w-]{0,40}[\"'\])]{0,2}\s{0,3}(?::=|=>|[=:])\s{0,3}(?:(?:basic|bearer)\s+)?")
ASSIGNED = re.compile(_ASSIGNED_NAME + r"""(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|["']?([^\s"']\S*))""",
                      re.I)
ASSIGNED_BEFORE = re.compile(_ASSIGNED_NAME + r"[\"']?$", re.I)
PASSWORD_BEFORE = re.compile(r"(?:passw|passphrase|passcode|pwd|(?<![a-z])pass(?![a-z]))[^\s=:]*\s*[=:]\W*$", re.I)
# Passwords that no name is assigned to: of a URL's user, of a command's user, and told in a sentence.
_URL_USER = r"""://[^\s/:@"']{0,64}:"""
_OPTION_USER = r"""(?<!\S)(?:-u|--user)[ =]["']?[^\s:"']{1,64}:"""
_TOLD = r"""(?:password|passphrase|passcode|passwd|pwd)\s{1,3}(?:is|was)\s{1,3}["']?"""
GIVEN = re.compile(rf"""{_URL_USER}([^\s/@"']+)@|{_OPTION_USER}([^\s"']+)|{_TOLD}([^\s"']+)""", re.I)
USER_BEFORE, TOLD_BEFORE = re.compile(f"(?:{_URL_USER}|{_OPTION_USER})$", re.I), re.compile(f"(?:{_TOLD})$", re.I)
GIVEN_SIGNS = re.compile("://|-u|pass|pwd", re.I)
# Values that stand for a credential without being one.
PLACEHOLDER = re.compile(r"\$\{.*|\$\(.*|\$[A-Z_]+|<.*>|\{.*\}|\[.*\]|%\w*%?|[A-Za-z_][\w.]*[(\[].*|(.)\1*|"
                         r"(?i:none|null|nil|true|false|undefined|required|optional|string|str|text|"
                         r"change_?me|your\W.*|your_.*)")
CREDENTIAL_WORDS = re.compile(r"token|secret|passw|pwd|credential|auth|bearer|api|key|private", re.I)
OTHER_WORDS = re.compile(r"commit|sha|md5|hash|checksum|digest|uuid|guid|version|build|order|invoice|"
                         r"number|account|file|path|branch|ref|id\b", re.I)
SAMPLE_PATH = re.compile(r"test|example|sample|fixture|mock|doc", re.I)

# The dictionary holds at most this many words, the most frequent ones of all documents.
DICTIONARY_WORDS = 100_000
# A task passes its counts on when it has so many different words.
COUNTED_WORDS = 200_000
REDACTED = "[credential removed]"

FINDINGS = ("doc_id long, first_char long, n_chars long, text_number long, value_at long, "
            "features array<double>")
# Places that lie in no longer one.
WIDEST = ("filter(places, x -> not exists(places, y -> y.n_chars > x.n_chars and y.first_char <= x.first_char "
          "and y.first_char + y.n_chars >= x.first_char + x.n_chars))")


def common_words(docs: DataFrame) -> set[str]:
    """The most frequent words of 4 to 12 letters in all texts of ``docs``.

    Counts are told apart by steps of about 4%, and words are taken a step at a time, as long as they are no more
    than ``DICTIONARY_WORDS``. Only these reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        word, counts = re.compile(r"(?<![a-z])[a-z]{4,12}(?![a-z])"), Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(word.findall((text.as_py() or "").lower()))
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    words = checkpointed(docs.select("text").mapInArrow(count, "word string, n long").groupBy("word")
                         .agg(F.sum("n").alias("n")).withColumn("level", F.floor(F.log2("n") * 16)))
    least, size = 0, 0
    for level, many in sorted(words.groupBy("level").count().collect(), reverse=True):
        size += many
        if size > DICTIONARY_WORDS:
            least = level + 1
            break
    return {row["word"] for row in words.where(F.col("level") >= least).select("word").collect()}


def _dictionary_share(value: str, dictionary: set[str]) -> float:
    """Share of ``value`` that dictionary words cover, taking the longest word at each place."""
    lower, covered, at = value.lower(), 0, 0
    while at < len(lower):
        size = next((n for n in range(12, 3, -1) if lower[at:at + n] in dictionary), 0)
        covered += size
        at += size or 1
    return covered / len(value)


def _values(text: str) -> list[tuple[int, int]]:
    """Start and end of every value that is assigned or given as a credential, in order."""
    spans = []
    for match in ASSIGNED.finditer(text) if "=" in text or ":" in text else ():
        start, end = match.span(match.lastindex)
        if match.lastindex == 3:
            value = re.split(r"&\w+=", match[3], maxsplit=1)[0]
            closing = "".join(pair[1] for pair in ("()", "[]", "{}", "<>") if pair[0] not in value)
            end = start + len(value.rstrip(".,;:\"'`" + closing) or value)
        spans.append((start, end))
    given = []
    for match in GIVEN.finditer(text) if GIVEN_SIGNS.search(text) else ():
        start, end = match.span(match.lastindex)
        if match.lastindex == 3:
            end = start + len(match[3].rstrip(".,;:!?)") or match[2])
        given.append((start, end))
    if given:
        assigned = iter([*spans, (len(text) + 1, len(text) + 1)])
        near = next(assigned)
        for start, end in given:
            while near[1] <= start:
                near = next(assigned)
            if end <= near[0]:
                spans.append((start, end))
        spans.sort()
    return spans


def candidates_in(text: str) -> Iterator[tuple[int, int, int]]:
    """Start and end of every candidate, and the start of the assigned or given value that it lies in, or its
    own. Long runs within such a value are candidates beside the whole value."""
    spans = _values(text)
    yield from ((start, end, start) for start, end in spans)
    at = 0
    for match in CANDIDATE.finditer(text):
        if any(map(str.isdigit, match[0])) or MIXED_CASE.search(match[0]):
            start, end = match.span()
            while at < len(spans) and spans[at][1] <= start:
                at += 1
            if at == len(spans) or end <= spans[at][0]:
                yield start, end, start
            elif (start, end) != spans[at]:
                yield start, end, spans[at][0]


def _kind(char: str) -> int:
    return char.isdigit() + 2 * char.isupper() + 3 * char.islower()


def features(text: str, start: int, end: int, path: str, dictionary: set[str]) -> list[float]:
    """What the forest sees of the candidate ``text[start:end]``."""
    value, before = text[start:end], text[max(0, start - 40):start]
    last_words = " ".join(re.findall(r"\w+", before)[-3:])
    next_words = " ".join(re.findall(r"\w+", text[end:end + 40])[:4])
    return [
        float(len(value)),
        sum(_kind(a) != _kind(b) for a, b in zip(value, value[1:])) / len(value),
        sum(map(str.isdigit, value)) / len(value),
        len(set(value)) / len(value),
        _dictionary_share(value, dictionary),
        float(bool(SAMPLE_PATH.search(path))),
        float(bool(CREDENTIAL_WORDS.search(last_words))),
        float(bool(OTHER_WORDS.search(last_words))),
        float(before.endswith(('"', "'", "=", ": "))),
        float(before.endswith(('"', "'", "=", "= "))),
        float(bool(ASSIGNED_BEFORE.search(before))),
        float(bool(PASSWORD_BEFORE.search(before))),
        float(bool(PLACEHOLDER.fullmatch(value))),
        sum(not char.isalnum() for char in value) / len(value),
        float(bool(USER_BEFORE.search(before))),
        float(bool(TOLD_BEFORE.search(before))),
        float(bool(CREDENTIAL_WORDS.search(next_words))),
        float(bool(OTHER_WORDS.search(next_words))),
    ]


Finding = tuple[str, str, str, str, bool]


def made_up_findings(dictionary: set[str], rows: int = 1_200) -> list[Finding]:
    """Labelled findings to start with: text before, value, text after, path, and whether it is a credential.

    All values are random. Pass reviewed findings of your own to ``fit_findings`` instead once there
    are any.
    """
    draw = random.Random(4)
    words = [word for word in sorted(dictionary)
             if not CREDENTIAL_WORDS.search(word) and not OTHER_WORDS.search(word)] or ["word", "name"]
    hexes, digits = "0123456789abcdef", "0123456789"
    mixed = digits + "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def value(alphabet: str, low: int, high: int) -> str:
        made = "".join(draw.choices(alphabet, k=draw.randint(low, high)))
        return made[:-1] + "7" if not any(map(str.isdigit, made)) else made

    found = []
    for _ in range(rows // 2):
        text = " ".join(draw.choices(words, k=3))
        name = draw.choice(["token", "api_key", "secret", "password", "auth token", "access_key", ""])
        secret = draw.choice([value(hexes, 32, 64), value(mixed, 20, 64), value(hexes, 40, 40).upper()])
        found.append((f"{text} {name}{draw.choice([' = \"', '=', ': ', ' '])}", secret, "app/main",
                      bool(name) or len(secret) >= 32))
        other = draw.choice([
            (draw.choice(["commit ", "sha256: ", "md5=", "checksum ", "build "]), value(hexes, 32, 64)),
            (draw.choice(["", "order ", "account number ", "id="]), value(digits, 16, 20)),
            ("", "-".join(draw.choices(words, k=4)) + draw.choice(digits)),
            (draw.choice(["file ", "path "]), "/".join(draw.choices(words, k=4)) + draw.choice(digits)),
            (draw.choice(["token=", "api_key: "]), draw.choice("xX0*-a1").replace("*", "0") * 20 + "0"),
            ("uuid ", "-".join(value(hexes, n, n) for n in (8, 4, 4, 4, 12)))])
        found.append((f"{text} {other[0]}", other[1], draw.choice(["app/main", "tests/data"]), False))
    # Values of any length and characters after a credential word.
    letters, signs = mixed[10:], "!@#$%^&*.?+~"
    for _ in range(rows // 2):
        text = " ".join(draw.choices(words, k=3))
        password = draw.choice(["password", "passwd", "pwd", "db_password", "passphrase"])
        name = draw.choice([password, draw.choice(["token", "api_key", "secret", "client_secret", "key"])])
        made = draw.choice([
            "".join(draw.choices(mixed + signs, k=draw.randint(6, 24))),
            "".join(draw.choices(letters, k=draw.randint(8, 24))),
            "".join(draw.choices(mixed, k=draw.randint(6, 15))),
            draw.choice(words).title() + draw.choice(signs) + "".join(draw.choices(digits, k=draw.randint(1, 4)))])
        found.append((f"{text} {name}{draw.choice([' = ', '=', ': ', ' = \"', ': \"'])}", made, "app/main", True))
        found.append((f"{text} {password}{draw.choice([' = ', '=', ' = \"', ': \"'])}",
                      "".join(draw.choices(words, k=draw.randint(1, 3))), "app/main", True))
        found += [(f"{text} {name}{before}", other, "app/main", False) for before, other in (
            (": ", draw.choice(words)),
            (draw.choice([" = ", "=", ": "]), draw.choice([
                "${" + name.upper() + "}", "$" + name.upper(), f"<{name}>", f"get_{name}()", f'os.environ["{name}"]',
                "None", "null", "true", "required", "*" * draw.randint(3, 12), "x" * draw.randint(3, 12)])))]
        found.append((f"{text} {draw.choice(['token', 'key', 'api'])}{draw.choice([' = ', ': '])}",
                      draw.choice([draw.choice(words), "".join(draw.choices(digits, k=draw.randint(1, 4)))]),
                      "app/main", False))
    after = [" " + " ".join(draw.choices(words, k=3)) for _ in found]
    found = [(before, value, then, path, secret) for (before, value, path, secret), then in zip(found, after)]
    # Passwords of users and passwords told, names in mixed case, and values explained by what follows.
    for _ in range(rows // 4):
        text, then = " ".join(draw.choices(words, k=3)), " " + " ".join(draw.choices(words, k=3))
        word, user = draw.choice(words), draw.choice(words)
        made = draw.choice(["".join(draw.choices(mixed + "!$*.?+~", k=draw.randint(6, 20))),
                            word + "".join(draw.choices(digits, k=draw.randint(1, 4)))])
        before = draw.choice([f"{text} {word}://{user}:", f"{text} -u {user}:", f"{text} --user {user}:"])
        told = f"{text} {draw.choice(['password', 'passphrase', 'pwd'])} {draw.choice(['is', 'was'])} "
        key = "".join(draw.choices(letters, k=draw.randint(20, 40)))
        found += [(before, draw.choice([made, made, word]), f"@{user}{then}" if "//" in before else then, "app/main", True),
                  (before, draw.choice(["${PASSWORD}", "$PASS", "<password>", "****", "xxxx"]), then, "app/main", False),
                  (told, made if any(map(str.isdigit, made)) else made + "7", then, "app/main", True),
                  (told, word, then, "app/main", False),
                  (f"{text} ", "".join(w.title() for w in draw.choices(words, k=draw.randint(4, 6))), then, "app/main", False),
                  (f"{text} {draw.choice(['access key ', 'secret ', 'token '])}", key, then, "app/main", True),
                  (f"{text} ", value(mixed, 20, 40), f" is the {draw.choice(['api key', 'token', 'secret'])}", "app/main", True),
                  (f"{text} ", value(hexes, 32, 64), f" is the {draw.choice(['commit', 'checksum', 'build'])}", "app/main", False)]
    return found


def fit_findings(spark: SparkSession, labelled: list[Finding],
                 dictionary: set[str]) -> RandomForestClassificationModel:
    """Trains the forest on labelled findings, as ``made_up_findings`` returns them."""
    rows = [(features(before + value + after, len(before), len(before) + len(value), path, dictionary),
             float(secret)) for before, value, after, path, secret in labelled]
    table = spark.createDataFrame(rows, "features array<double>, label double")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=4)
    return forest.fit(table.withColumn("features", array_to_vector("features")))


def find_secrets(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Credentials in the whole texts of ``docs`` (``doc_id``, ``text``).

    Returns one row per credential: ``doc_id``, its place ``first_char`` (from 0) and ``n_chars`` in
    code points, and the ``score`` of the forest, over 0.5. ``path`` names a column with the path or
    source of a document. Null and empty texts have no credentials. The values are not returned.
    """
    spark = docs.sparkSession
    dictionary = common_words(docs)
    model = fit_findings(spark, made_up_findings(dictionary), dictionary)
    shared = spark.sparkContext.broadcast(dictionary)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for doc, text, source in zip(*(batch.column(name) for name in ("doc_id", "text", "path"))):
                text, number = text.as_py() or "", number + 1
                rows += [(doc.as_py(), start, end - start, number, value_at, features(
                             text, start, end, source.as_py() or "", shared.value))
                         for start, end, value_at in candidates_in(text)]
            if rows:
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(column, pa.int64()) for column in columns[:5]),
                     pa.array(columns[5], pa.list_(pa.float64()))],
                    ["doc_id", "first_char", "n_chars", "text_number", "value_at", "features"])

    texts = docs.select(F.col("doc_id").cast("long"), "text",
                        (F.col(path).cast("string") if path else F.lit("")).alias("path"))
    found = texts.mapInArrow(candidates, FINDINGS).withColumn("features", array_to_vector("features"))
    place = F.struct("doc_id", "first_char", "n_chars", vector_to_array("probability")[1].alias("score"))
    return (model.transform(found).where("prediction = 1")
            .groupBy("text_number", "value_at").agg(F.collect_list(place).alias("places"))
            .select(F.inline(F.expr(WIDEST))))


def redact_secrets(docs: DataFrame, path: str | None = None, key: str = "doc_id") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by a remark; all rows are kept.

    ``key`` names a column of whole numbers that tells the rows apart. Of rows that repeat a key,
    each must have the same text.
    """
    places = (find_secrets(docs.withColumn("doc_id", F.col(key)), path).groupBy("doc_id")
              .agg(F.sort_array(F.collect_set(F.struct("first_char", "n_chars"))).alias("_places")))

    @F.arrow_udf("string")
    def redact(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            done = []
            for text, found in zip(texts, lists):
                if not found.is_valid or not text.is_valid:
                    done.append(text.as_py())
                    continue
                text, parts, at = text.as_py(), [], 0
                for place in found.as_py():
                    parts += [text[at:place["first_char"]], REDACTED]
                    at = place["first_char"] + place["n_chars"]
                done.append("".join([*parts, text[at:]]))
            yield pa.array(done, pa.string())

    marked = docs.join(places.withColumnRenamed("doc_id", "_doc"), F.col(key) == F.col("_doc"), "left")
    return marked.withColumn("text", redact("text", "_places")).select(docs.columns)


def run_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the ``documents`` of ``folder``."""
    return find_secrets(read_table(spark, folder, "documents"), path="source")

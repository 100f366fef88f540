"""Tests for secret detection and redaction. All credentials are fake."""

import re
import time
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm import queries
from rosterlake.llm.secret_scan import find_secrets, redact_secrets, scan
from tests.builders import count_values
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    read_rows,
)

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
FRAGMENTS = [*"=: \"'\n+😀$xſ", "Token", "api_key", "ſecret", "abc123", "${x}"]
FRAGMENTS += [HEX[:13], ACCESS[:11]]


def find_regex_spans(text: str, group: int = 2) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = re.finditer(assignment_pattern, text, re.I | re.A)
    spans = [("assign", *m.span(group), 6) for m in matches if len(m[2]) >= 6]
    spans += [("access", *m.span(), 20) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    spans += [("hex", *m.span(), 24) for m in re.finditer("[0-9a-f]+", text)]
    return sorted(
        (s[:3] for s in spans if s[2] - s[1] >= s[3]), key=lambda span: span[1]
    )


def extract_literals(text: str) -> list[str]:
    return [text[start:end] for kind, start, end, _ in scan(text) if kind == "literal"]


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    spans = scan(text)
    assert [span[:3] for span in spans if span[0] != "literal"] == find_regex_spans(
        text
    )
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


@pytest.mark.parametrize(
    "text, secrets",
    [
        ('db_pwd = "blue otter #9"', ["blue otter #9"]),
        ('{"user": "x", "signingKey": "Zm9v!YmFy"}', ["Zm9v!YmFy"]),
        ("export DB_PASS=tr0ub4dor\nexport DB_HOST=db01234", ["tr0ub4dor"]),
        ("smtp:\n  passphrase: quietbadger\n", ["quietbadger"]),
        ("<password>p@ss w0rd</password>", ["p@ss w0rd"]),
        ("pwd: str = 'it\\'s m1ne'", ["it\\'s m1ne"]),
        ("ENV['AUTH'] := b\"k3y&more\"", ["k3y&more"]),
        ("$creds => 'a1!b2@c3'", ["a1!b2@c3"]),
        ('PRIVATE_KEY = """line one\nline two"""', ["line one\nline two"]),
        ('dsn = "Server=db;Pwd=m00n!light;User=me"', ["m00n!light"]),
        ("url=https://db.test/?user=me&pwd=s4lted&x=1", ["s4lted"]),
        ("It's here, isn't it: pwd = 'h1dden!'", ["h1dden!"]),
        ('a = "gr33n-heron"\nb = a\nconnect(pwd=b)', ["gr33n-heron"]),
        ('x = "ab1"; y = "cd2"; self.pwd = x + y + "!"', ["ab1", "cd2", "!"]),
        ('x = "ab1"\ny = "cd2"\npwd = x+y', ["ab1", "cd2"]),
        ('x = "first-1"\nx = "second-2"\npwd = x\nx = "third-3"', ["second-2"]),
        ("pwd: ${LATER}\nLATER=l4ter-on", ["l4ter-on"]),
        ('part = "9f8e7d"\nauth = f"k-{part}"', ["9f8e7d", "k-"]),
        ('var pwd string = "g0pher-hole"', ["g0pher-hole"]),
        ('const char pwd[] = "c4stle!"', ["c4stle!"]),
        ('#define WIFI_PASS "r0uter-9"', ["r0uter-9"]),
        ("ENV DB_PASS wh4le-song", ["wh4le-song"]),
        ("client --user me --password t0p-hat --verbose", ["t0p-hat"]),
        ("define('DB_PASSWORD', 'el3phant!');", ["el3phant!"]),
        ('os.environ.get("API_TOKEN", "f4ll-back")', ["f4ll-back"]),
        ('K = "c0ffee-bean"; source.setPassword(K);', ["c0ffee-bean"]),
        ('<add key="smtp.password" value="p0st-box"/>', ["p0st-box"]),
        (
            "- name: DB_PASSWORD\n  value: h3lm-wheel\n- name: X\n  value: pl4in-1",
            ["h3lm-wheel"],
        ),
        ('url = "postgres://me:sl0w!owl@db.test:5432/x"', ["sl0w!owl"]),
        ("X=r3d-kite\nURL=redis://:${X}@cache.test", ["r3d-kite"]),
        ("Authorization: Bearer m4de.up.t0ken", ["m4de.up.t0ken"]),
        ("tls:\n  private_key: |\n    Zm9v\n    YmFy\n  port: 1", ["Zm9v\n    YmFy"]),
        ("script: |\n  cd app\n  pwd='n3sted!'\n", ["n3sted!"]),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text, secrets):
    assert extract_literals(text) == secrets


def test_redacts_secrets_without_assignment_operator(spark):
    templates = ['#define PWD "{}"', "ENV PWD {}", "run --pwd {}", 'setPwd("{}")']
    docs_df = make_documents_df(
        spark, enumerate(template.format("s1lent-fox") for template in templates)
    )
    assert count_values(redact_secrets(docs_df, mask="*"), "text") == Counter(
        t.format("*") for t in templates
    )


@pytest.mark.parametrize(
    "unit", ["-", " pwd: |\n", "://a:", "name:", "setA(", "--a ", "ENV "]
)
def test_scans_repeated_prefixes_in_linear_time(unit):
    start = time.process_time()
    scan(unit * 30_000)
    assert time.process_time() - start < 5


@pytest.mark.parametrize(
    "text",
    [
        'password_file = "/etc/app/pw.txt"',
        'rows.select("password", "user_1"); user.set_password(typed_in2)',
        "Use the --password option, or --token --verbose1.",
        "https://db.test:5432/a@b and ftp://me:password@db.test",
        "db:\n  pwd: |\n  host: db-0001",
        'sort_key = "created_at"; compass = "north-east"',
        'pwd = "changeme"; auth = "<your key>"; creds = "${UNSET}"; pw = "********"',
        'pwd = os.environ["PWD_1"]; auth = load_auth2(); creds = other.creds',
        'if pwd == "compared": pass',
        "The mountain pass: nobody crossed it that winter.",
        'unused = "gr33n-heron"\npwd = "ab"',
        "a = b\nb = a\npwd = a",
    ],
)
def test_ignores_non_secret_assignments(text):
    assert extract_literals(text) == []


@pytest.mark.parametrize(
    "text",
    [
        "a=" * 100_000,
        "a=" * 50_000 + "(",
        ">" * 200_000,
        'a="' * 50_000,
        "a=b + " * 30_000,
        "a=`" * 50_000,
        "a = " * 50_000,
        "a:=a+=a.b-" * 20_000,
        'a="x" "' * 30_000,
        'v0 = "s3ed"\n'
        + "".join(f"v{n + 1} = v{n} + v{n}\n" for n in range(5000))
        + "pwd = v5000",
    ],
    ids=lambda text: repr(text[-8:]),
)
def test_scans_adversarial_input_in_linear_time(text):
    start = time.process_time()
    scan(text)
    assert time.process_time() - start < 10


def test_scans_and_redacts_edge_case_rows(spark):
    redactions = {
        f'😀 token = "{HEX}" and {ACCESS}.': '😀 token = "[REDACTED]" and [REDACTED].',
        "pwd <- 'h1dden!'": "pwd <- '[REDACTED]'",
        "word " * 50_000 + "password=abc123": "word " * 50_000 + "password=[REDACTED]",
        "a" * 20_000: "[REDACTED]",
    }
    rows = [*EDGE_CASE_ROWS, *((9, text) for text in redactions)]
    docs_df = make_documents_df(spark, rows).selectExpr("*", "-1L AS n_chars")
    actual = Counter(
        (r.doc_id, *map(tuple, r.spans)) for r in find_secrets(docs_df).collect()
    )
    assert actual == Counter((doc_id, *scan(text or "")) for doc_id, text in rows)

    redacted_df = redact_secrets(docs_df, length_column="n_chars")
    assert redacted_df.schema.simpleString() == docs_df.schema.simpleString()
    assert count_values(redacted_df, "doc_id", "text", "n_chars") == Counter(
        (
            doc_id,
            redactions.get(text, text),
            len(redactions[text]) if text in redactions else -1,
        )
        for doc_id, text in rows
    )
    assert not any(map(scan, redactions.values()))
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_sample_digests_match_reference(spark, data_root):
    def summarize_spans(text: str) -> tuple:
        spans = find_regex_spans(text, group=0)
        kind_counts = Counter(kind for kind, *_ in spans)
        digest = sha256(",".join(":".join(map(str, span)) for span in spans).encode())
        return (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest.hexdigest(),
        )

    data_dir = str(data_root / "sf0.01")
    result_df = queries.secret_spans(spark, data_dir)
    assert get_physical_plan(result_df).count("over_texts") == 1
    expected = Counter(
        (doc_id, *summarize_spans(text)) for doc_id, text in read_rows(data_dir)
    )
    assert count_values(result_df.drop("spans")) == expected


def test_reported_assignment_spans_start_at_variable_name(spark, tmp_path):
    expected = {
        f'😀 Token = "{HEX}"': "assign:2:43,hex:11:43",
        f"apikey:{ACCESS}": "assign:0:27,access:7:27",
        "\0é\r\n" * 50_000 + "passwd=abc123": "assign:200000:200013",
        "password=abc12": "",
        None: "",
    }
    make_documents_df(spark, enumerate(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, base_spans in zip(actual, expected.values(), strict=True):
        assert row[1:4] == tuple(map(base_spans.count, ["assign", "access", "hex"]))
        assert (
            row.base_sha256 == sha256(base_spans.encode()).hexdigest()
            and base_spans in row.spans
        )

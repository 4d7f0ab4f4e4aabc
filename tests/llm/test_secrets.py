"""Secret scans against a plain scan. All secrets here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

from accesslens.llm import secrets
from tests.llm.cases import documents, odd_rows, prose

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_known(text):
    return {"assign": [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6],
            "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
            "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]}


def plain_random(text, allowed=None):
    found = []
    for kind in secrets.CLASSES:
        for m in re.finditer(f"[{re.escape(kind.characters)}]{{{secrets.WINDOW},}}", text):
            if any(re.search(p.replace(r"\z", r"\Z"), m[0]) for p in (secrets.ALLOWED if allowed is None else allowed)):
                continue
            spans = []
            for i in range(len(m[0]) - secrets.WINDOW + 1):
                window = m[0][i:i + secrets.WINDOW]
                entropy = -sum(c / len(window) * math.log2(c / len(window)) for c in Counter(window).values())
                if entropy >= kind.bits - 1e-9:
                    at = m.start() + i
                    if spans and spans[-1][1] >= at:
                        spans[-1] = (spans[-1][0], at + secrets.WINDOW)
                    else:
                        spans.append((at, at + secrets.WINDOW))
            found += [(*s, kind.name) for s in spans]
    return sorted(found)


def check(spark, texts, allowed=None):
    rows = [(i, t, "a", "x", 1, "y") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in secrets.scan(documents(spark, rows), allowed).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        for kind, spans in plain_known(text or "").items():
            assert [(s.start, s.end) for s in got[i][kind]] == spans, (kind, text)
        assert sorted((s.start, s.end, s.kind) for s in got[i].random) == plain_random(text or "", allowed), text
    return got


def test_known_forms(spark):
    key = "AKIA" + "Q7" * 8
    check(spark, [
        "été 😀 password: hunter2222, PassWd='a.b-c=d'", "secret=token:abcdefgh", "token==abc api_key = \"x/y+z_1\" apikey:123456",
        f"{key}{key} {key[:-1]} x{key}", "0123456789abcdef01234567 0123456789abcdef0123456", "DEADBEEF" * 4 + "deadbeef" * 4,
        "", None, "password=\nabcdefgh", "secret:secret:secret:abcdef", "tokentoken = 'abcdef'" * 30])


def test_random_strings(spark):
    rng = random.Random(21)
    alphabet = string.ascii_letters + string.digits + "+/"
    texts = []
    for _ in range(60):
        parts = [prose(rng, 5), "".join(rng.choices(alphabet, k=rng.randint(15, 60))), "-".join(prose(rng, 6).split()),
                 "".join(rng.choices("0123456789ABCDEF", k=rng.randint(15, 50))), "a1" * rng.randint(1, 30), "ñ"]
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "", ", "]).join(parts))
    check(spark, texts)
    check(spark, texts[:9], allowed=[])


def test_allow_list(spark):
    found = check(spark, ["123e4567-e89b-12d3-a456-426614174000", "Donaudampfschifffahrtsgesellschaft", "2026-03-09/2026-03-16/12345678",
                          "EXAMPLE9aB3xK7qLm2Zt8Wv5", "sk_9aB3xK7qLm2Zt8Wv5Rn4Yc6"])
    assert [bool(found[i].random) for i in range(5)] == [False, False, False, False, True]


def test_odd_rows(spark):
    rows = secrets.scan(documents(spark)).collect()
    assert len(rows) == len(odd_rows()) and secrets.scan(documents(spark, [])).collect() == []
    text = secrets.scan(documents(spark, [(1, "token: AKIA" + "B" * 20, None, None, None, None)])).select(
        secrets.written(secrets.F.concat("access", "assign")).alias("s")).first().s
    assert text == "assign:0:31,access:7:31"

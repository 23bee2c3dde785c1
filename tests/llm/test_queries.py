"""Corpus queries against plain Python over the same small tables. All texts and identifiers are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from supplyweave.llm import queries

SPACE = " \t\n\x0b\x0c\r"
PIECES = ["mail a.b@mail.example.com", "x@y", "a@b.c@d.e", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "card 4111 1111 1111 1111", "4111-1111-1111-1112",
          "+46 (70) 123-45 67", "+1 2", "é", "MENU ", "\tmenu", "\n", "\n\n", "plain words", "", "0000000000000000"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    pick = random.Random(7)
    texts = ["".join(pick.choice(PIECES) + pick.choice([" ", "", "\n"]) for _ in range(pick.randint(0, 25))) for _ in range(300)]
    texts += [None, "", "menu", "x" * 30_000]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    return root, dict(enumerate(texts))


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_shared_lines_as_counted_in_python(spark, corpus):
    root, texts = corpus
    split = {i: (t or "").split("\n") for i, t in texts.items()}
    count = Counter(key for ls in split.values() for key in {lower(line.strip(SPACE)) for line in ls})
    want = {}
    for i, ls in split.items():
        kept = [x for x in ls if not lower(x.strip(SPACE)) or count[lower(x.strip(SPACE))] < 10]
        want[i] = (len(ls), len(ls) - len(kept), digest("\n".join(kept)))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.without_shared_lines(spark, root).collect()} == want


def checksum(digits: str) -> bool:
    total = 0
    for n, d in enumerate(reversed(digits)):
        value = int(d) * (1 + n % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def test_personal_data_as_found_by_plain_patterns(spark, corpus):
    root, texts = corpus
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 12 <= len(d) <= 19 and checksum(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
    }
    want = {}
    for i, text in texts.items():
        spans = [
            (m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (form, valid)) in enumerate(forms.items())
            for m in re.finditer(form, text or "") if valid(m.group(), re.sub("[^0-9]", "", m.group()))
        ]
        kinds = Counter(n for _, n, _ in spans)
        want[i] = (*(kinds[n] for n in range(4)), digest(",".join(s for *_, s in sorted(spans))))
    found = queries.personal_data(spark, root).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in found} == want

"""The jobs' digests against plain Python over a folder of small tables.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyedflow.llm import jobs

SPACES = " \t\n\x0b\x0c\r"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PIECES = [
    "jo.doe@mail.example.com", "a@b", "a@b.c_d@e.f", "é@x.org", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "4539 1488 0343 6467", "4539148803436467",
    "1234567890123456", "+1 (212) 555-0199", "+12", "+44 20 7946 0958.", "+1234567890123456789", "# # 100 %", "\n", "\n\n", "🙂 naïve", "card: 4111-1111-1111-1111,", "- - -",
]


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    pick = random.Random(11)
    shared = "This line stands in many of the documents, in one spelling or another."
    passage = " ".join(pick.choice(["ähre", "boot", "chor", "dorf", "esel"]) for _ in range(60))
    found: dict[int, str | None] = {1: None, 2: "", 3: " \n\t", 4: passage + " " + passage, 5: "x" * 450}
    for i in range(10, 60):
        parts = [pick.choice(PIECES) if pick.random() < 0.5 else f"w{pick.randrange(30)}" for _ in range(pick.randrange(5, 150))]
        lines = [" ".join(parts)] + [pick.choice(["  ", ""]) + (shared.upper() if i % 3 else shared)] * (i % 4)
        found[i] = "\n".join(lines) + (passage if i % 7 == 0 else "")
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("tables")
    rows = [(k, t, "en", f"host{k % 3}") for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")
    return str(root)


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    checks = {"ip": lambda: all(int(x) <= 255 for x in found.split(".")), "card": lambda: 14 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 10 <= len(digits) <= 15}
    return checks.get(kind, lambda: True)()


def test_personal_data(spark, folder, texts):
    got = jobs.personal_data(spark, folder).collect()
    assert len(got) == len(texts)
    seen = collections.Counter()
    for r in got:
        spans = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, texts[r.doc_id] or "") if valid(kind, m[0])]
        counts = collections.Counter(s[3] for s in spans)
        seen += counts
        assert {k: r[f"n_{k}"] for k in PATTERNS} == {k: counts[k] for k in PATTERNS}, texts[r.doc_id]
        written = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        assert r.base_sha256 == sha(",".join(written))
        assert set(written) <= set(r.spans.split(",")) | {""}
    assert len(set(seen.values())) > 1 and len(seen) == 4


def test_lines(spark, folder, texts):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))
    holders = collections.defaultdict(set)
    for k, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(k)
    drops = lambda k, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and k != max(holders[key(line)])
    for r in jobs.documents_without_repeated_lines(spark, folder).collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [line for line in lines if not drops(r.doc_id, line)]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_repeated_strings(spark, folder, texts):
    data = {k: (t or "").encode() for k, t in texts.items()}
    count = collections.Counter(d[i : i + 200] for d in data.values() for i in range(len(d) - 199))
    for r in jobs.documents_without_repeated_strings(spark, folder).collect():
        own = data[r.doc_id]
        gone = np.zeros(len(own) + 2, bool)
        for i in range(len(own) - 199):
            if count[own[i : i + 200]] > 1:
                gone[i + 1 : i + 201] = True
        runs = int((gone[1:] & ~gone[:-1]).sum())
        kept = bytes(b for b, g in zip(own, gone[1:]) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(own), int(gone.sum()), runs, sha(kept))


def test_packed_documents(spark, folder, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {k: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for k, t in texts.items()}
    got = jobs.packed_documents(spark, folder).collect()
    sequences, starts = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(piece) == r.length > 0 and r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(piece.tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        starts[r.doc_id].append((r.start, r.length))
    for pieces in [*sequences.values(), *starts.values()]:
        pieces.sort()
        assert [at for at, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]]
    assert starts.keys() == texts.keys() and all(sum(n for _, n in p) <= 2048 for p in sequences.values())
    assert len(sequences) == -(-sum(map(len, ids.values())) // 2048)


def test_host_quality(spark, folder, texts):
    for r in jobs.judged_documents(spark, folder).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and r.kept <= (not r.base_failed)

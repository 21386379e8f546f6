"""The ready-to-run jobs over whole tables: columns, rows and digests against plain Python."""

import base64
import collections
import hashlib
import re
import zlib

import pytest
import tiktoken

from ledgerloom.llm import bpe, queries
from ledgerloom.llm.common import read
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def texts_of(spark, root):
    return [(r.doc_id, r.text or "") for r in read(spark, root, "documents").select("doc_id", "text").collect()]


def same_rows(df, want):
    assert collections.Counter(map(tuple, df.collect())) == collections.Counter(want)


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(re.sub("[^0-9]", "", s)) <= 19 and luhn(re.sub("[^0-9]", "", s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
}


def test_personal_data(spark, root):
    want = []
    for doc_id, text in texts_of(spark, root):
        found = {kind: [m.span() for m in re.finditer(p, text) if valid(m[0])] for kind, (p, valid) in PATTERNS.items()}
        spans = sorted((start, i, f"{kind}:{start}:{end}") for i, (kind, at) in enumerate(found.items()) for start, end in at)
        want.append((doc_id, *map(len, found.values()), sha(",".join(s for *_, s in spans))))
    same_rows(queries.personal_data(spark, root).drop("spans"), want)


def test_token_ids(spark, root):
    with open(queries.default_vocabulary(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    wanted = tiktoken.Encoding("test", pat_str=bpe.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    ids = [(i, t, wanted.encode_ordinary(t)) for i, t in texts_of(spark, root)]
    same_rows(queries.token_ids(spark, root), [(i, len(x), sha(" ".join(map(str, x))), sha(t)) for i, t, x in ids])


def test_chat_windows(spark, root):
    table = read(spark, root, "conversations")
    turns = collections.defaultdict(list)
    for r in table.collect():
        turns[r.conv_id].append((r.turn, r.role or "", r.text or ""))
    want = {}
    for conv_id, said in turns.items():
        places = {turn for turn, *_ in said}
        if None in places or len(places) < len(said):
            continue  # The order of turns without a place of their own is open.
        said = [(role, text) for _, role, text in sorted(said)]
        loss = "".join(text for role, text in said if role == "assistant")
        want[conv_id] = (conv_id, len(said), sha("".join(f"{role}\n{text}\n" for role, text in said)), len(loss), sha(loss))
    got = {r.conv_id: tuple(r)[:5] for r in queries.chat_windows(table).collect()}
    assert set(got) == set(turns) and len(want) > len(turns) / 2
    assert {i: got[i] for i in want} == want


def test_url_verdicts(spark, root):
    got = queries.url_verdicts(spark, root).collect()
    pages = read(spark, root, "pages").select("page_id", "url").collect()
    want = []
    for page in pages:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", page.url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [r for r in queries.URL_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.name()), default=None)
        want.append((page.page_id, host, path, rule and rule.name(), rule and rule.verdict))
    assert collections.Counter((*tuple(r)[:4], r.rule and r.verdict) for r in got) == collections.Counter(want)
    # Without a rule the verdict is the same for all of a host's pages.
    assert all(len({r.verdict for r in got if r.host == h and not r.rule}) <= 1 for h in {r.host for r in got})


def test_document_quality(spark, root):
    rows = queries.document_quality(spark, root).collect()
    assert collections.Counter(r.doc_id for r in rows) == collections.Counter(i for i, _ in texts_of(spark, root))
    for r in rows:
        assert r.doc_id is None or r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)


def test_page_texts(spark, root):
    rows = queries.page_texts(spark, root).collect()
    assert collections.Counter((r.page_id, r.url) for r in rows) == collections.Counter(map(tuple, read(spark, root, "pages").select("page_id", "url").collect()))
    assert all(r.n_chars == len(r.text) for r in rows) and any(r.text for r in rows)


def test_every_vector_and_document_is_told_of(spark, root):
    ids = [r.vec_id for r in read(spark, root, "embeddings").select("vec_id").collect()]
    assert {r.vec_id for r in queries.linked_vectors(spark, root).collect()} == set(ids)
    nearest = queries.nearest_vectors(spark, root).select("query_id", "rank", "vec_id", "score").collect()
    assert {r.query_id % 20 for r in nearest} == {0} and max(r["rank"] for r in nearest) == 20
    documents = {i for i, _ in texts_of(spark, root)}
    assert {r.doc_id for r in queries.duplicate_classes(spark, root).collect()} == documents
    assert {r.doc_id for r in queries.language_scores(spark, root).collect()} == documents
    assert {r.doc_id for r in queries.benchmark_leaks(spark, root).collect()} <= documents

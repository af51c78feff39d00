"""Operators on pairs of rows and the archive converter, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tradewind.llm import archives, graphs, jaccard_join, lattice
from tradewind.session import fresh_path


def components(ids, links) -> dict[int, int]:
    """Smallest id reachable from each."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)]
    got = {r.id: r.component for r in graphs.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = components({i for link in links for i in link}, links)
    assert got == {i: c for i, c in expected.items() if i != c}


def test_similar_texts_equal_brute_force_also_in_many_tiles(spark, monkeypatch):
    pick = random.Random(1)
    base = [[f"w{pick.randrange(400)}" for _ in range(pick.choice([3, 5, 12, 60, 150]))] for _ in range(12)]
    texts = [None, "", " \n", "a b", "A  B"]
    for i in range(150):
        words = list(base[i % 12])
        for _ in range(pick.randrange(4)):
            words[pick.randrange(len(words))] = f"x{pick.randrange(50)}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    expected = components(range(len(texts)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as component", "2 as key")
    for most, broadcast in ((2_000_000, 2_000_000), (6_000, 0)):
        monkeypatch.setattr(jaccard_join, "TILE_NGRAMS", most)
        monkeypatch.setattr(graphs, "BROADCAST_ROWS", broadcast)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.ngram_groups(docs).collect()}
        assert got == {i: (len(sets[i]), expected[i]) for i in range(len(texts))}
    assert jaccard_join.ngram_groups(docs.limit(0)).count() == 0


def test_minima_tell_similar_texts_from_those_with_one_template():
    pick, maker = random.Random(2), jaccard_join.KeyMaker(85)
    # Half of each page is the same template, so two pages share a third of their n-grams; the last is almost the first.
    template = " ".join(f"t{i}" for i in range(150))
    pages = [f"{template} " + " ".join(f"w{pick.randrange(10**6)}" for _ in range(150)) for _ in range(60)]
    minima = [maker.keys(jaccard_join.ngram_set(text, 4))[1] for text in [*pages, pages[0].rsplit(" ", 5)[0]]]
    table = pa.table({"id": pa.array(range(100, 161)), "minima": pa.array(minima, pa.binary())})
    assert jaccard_join.alike(table, maker.least_agreeing).to_pylist() == [{"id": 160, "first": 100}]


def test_cells_part_unrelated_vectors():
    vectors = np.random.default_rng(3).standard_normal((20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    _, sizes = np.unique(lattice.cells_of(vectors), return_counts=True)
    assert (sizes * (sizes - 1) / 2).sum() < len(vectors)


def test_similar_vectors_equal_brute_force_also_in_many_tiles(spark, monkeypatch):
    random_ = np.random.default_rng(1)
    centres = random_.standard_normal((12, 32))
    vectors = [(centres[i % 12] + random_.standard_normal(32) * random_.choice([0.0, 0.05, 0.1])).astype(np.float32).tolist() for i in range(200)]
    rows = [(i, v, i % 12 % 5 if i % 50 else None) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [], 1), (904, [None] + [1.0] * 31, 1), (905, [1.0, 2.0], 1), (906, [2.0, 4.0], 1)]
    usable = {i: np.array(v, float) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: lab for i, _, lab in rows}
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    links = [(i, j) for i in usable for j in usable if i < j and label[i] == label[j] and len(usable[i]) == len(usable[j]) and cosine(usable[i], usable[j]) >= 0.98]
    expected = components(label, links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for most in (1000, 7):
        monkeypatch.setattr(lattice, "TILE_VECTORS", most)
        for r in lattice.vector_groups(table).collect():
            n = sum(r.vec_id in link for link in links)
            assert (r.n_links, r.component_id, r.kept) == (n, expected[r.vec_id], expected[r.vec_id] == r.vec_id)


def test_nearest_lattice_points():
    x = np.random.default_rng(2).standard_normal((200, 8)) * 2
    near, steps = lattice.nearest_point(x), lattice.shortest_vectors()
    assert len(np.unique(steps, axis=0)) == 240 and np.allclose((steps**2).sum(axis=1), 2)
    assert np.allclose(near.sum(axis=1) % 2, 0)
    distance = ((x - near) ** 2).sum(axis=1)
    assert all((((x[:, None] - near[:, None] - steps) ** 2).sum(axis=2) >= distance[:, None] - 1e-9).ravel())


def test_archives_of_both_versions(spark):
    http = lambda key, body: f"HTTP/1.1 200 OK\r\nX-Capture-Key: {key}\r\n\r\n".encode() + body
    bodies = {3: b"same", 1: b"same", 2: b"", 5: b"", 4: "é\r\n\r\nWARC/1.0\r\n".encode()}

    def arc(version: int, fields: str, middle: str, keys: list[int]) -> bytes:
        block = f"{version} 0 Example\n{fields}\n".encode()
        out = f"filedesc://x.arc 0.0.0.0 20240101000000 text/plain{middle} {len(block)}\n".encode() + block + b"\n"
        for key in keys:
            content = http(key, bodies[key])
            out += f"http://example.com/a b 192.0.2.1 20240102030405 text/html{middle} {len(content)}\n".encode() + content + b"\n"
        return out

    first = "URL IP-address Archive-date Content-type Archive-length"
    second = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
    files = [("a.arc", bytearray(arc(1, first, "", [3, 2]))), ("b.arc", bytearray(arc(2, second, " 200 - - 0 x", [1, 5, 4])))]
    table = spark.createDataFrame(files, "path string, content binary")
    path = fresh_path(spark, "warc")
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to, r.payload_digest) for r in archives.convert(table, path).collect()}
    digest = {k: archives.payload_digest(v) for k, v in bodies.items()}
    assert got == {k: (len(v), "revisit" if k in (3, 5) else "response", {3: 1, 5: 2}.get(k), digest[k]) for k, v in bodies.items()}
    record = archives.read_warc(spark, path).where("record_type = 'response' and payload_bytes > 10").first()
    assert (record.url, record.date, bytes(record.payload)) == ("http://example.com/a b", "2024-01-02T03:04:05Z", bodies[4])

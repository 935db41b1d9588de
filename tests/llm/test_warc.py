"""Pages written to web archives and read back."""

import base64
import hashlib
import random

import pytest
import zstandard

from surveytab.llm import warc

SCHEMA = "page_id long, url string, html string, content string"


@pytest.fixture(scope="module")
def pages():
    """Made-up pages: null and empty ones, copies, header-like text, odd addresses, repeated ids."""
    rng = random.Random(6)
    texts = [None, "", "\r\n\r\n", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc", "é日本", "<p>x</p>" * 20000]
    texts += [f"<html><body><p>{' '.join(rng.choices('one two three four five'.split(), k=40))}</p></body></html>" for _ in range(200)]
    texts += [rng.choice(texts) for _ in range(200)]
    rng.shuffle(texts)
    urls = ["http://made.up/a: b", "http://made.up/é?x=1\r\ny", "", None]
    rows = [(i, urls[i % 4], text, "x") for i, text in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, None, texts[3], "x"), (-5, "u", texts[7], "x")]


def wanted_records(pages, least_bytes=0):
    first = {}
    for key, _, html, _ in pages:
        if key is not None:
            first[html or ""] = min(key, first.get(html or "", key))
    for key, url, html, _ in pages:
        payload = (html or "").encode()
        again = key is not None and len(payload) >= least_bytes and first[html or ""] != key
        yield (key, url and url.replace("\r", "%0D").replace("\n", "%0A"), len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
               "revisit" if again else "response", first[html or ""] if again else None, None if again else payload)


@pytest.mark.parametrize("least_bytes", [0, 100])
def test_round_trip(spark, pages, tmp_path, least_bytes):
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, SCHEMA), folder, least_bytes, archive_bytes=3000)
    found = [(*r[:6], None if r.payload is None else bytes(r.payload)) for r in warc.read_archives(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(wanted_records(pages, least_bytes), key=repr)
    archives = [path.read_bytes() for path in (tmp_path / "archives").glob("part-*")]
    assert len(archives) > 4 and all(a.startswith(warc.DICTIONARY) and a.endswith(warc.CLOSING) for a in archives)


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert warc.read_archives(spark, folder).isEmpty()


def archive_of(*records, dictionary=b"a dictionary of plain text"):
    encoder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    stored = zstandard.compress(dictionary)
    return warc.DICTIONARY + len(stored).to_bytes(4, "little") + stored + b"".join(map(encoder.compress, records)) + warc.CLOSING


def test_damaged_archives_are_errors():
    payload = b"<p>made up</p>"
    good = warc.record(1, "u", payload, warc.payload_digest(payload), len(payload), None, "2020-01-01T00:00:00Z")
    assert [row[0] for row in warc.read_archive(archive_of(good, good))] == [1, 1]
    for bad in (good[:-1], good.replace(b"made", b"mode"), good.replace(b"WARC/1.1", b"WORC/1.1"), good + b"x"):
        with pytest.raises(ValueError):
            list(warc.read_archive(archive_of(good, bad)))
    for end in (3, 20, 60, 12):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(warc.read_archive(archive_of(good)[:-end]))

import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from coverbook.llm.jobs import BYTE_TOKENIZER, EOS_TOKEN_ID, stored_token_ids
from coverbook.llm.token_store import TextEncoder, TokenStore
from coverbook.llm.vocabularies import read_vocabulary
from tests.llm.corpus import DOCUMENTS, sort_rows
from tests.support.compare import values
from tests.support.settings import settings


def reference_encode(texts, tokenizer_file=BYTE_TOKENIZER):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_documents_are_stored_contiguously_in_id_order(spark, odd_corpus, as_if_large):
    stored = values(
        stored_token_ids(spark, odd_corpus), "start", "doc_id", "n_tokens", "ids_crc32"
    )
    token_ids = [
        ids + [EOS_TOKEN_ID]
        for ids in reference_encode([text or "" for _, text, *_ in DOCUMENTS])
    ]
    token_stats = [
        (len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))) for ids in token_ids
    ]
    expected = sort_rows(
        (doc_id, *stats) for (doc_id, *_), stats in zip(DOCUMENTS, token_stats)
    )
    assert sort_rows(row[1:] for row in stored) == expected
    assert [row[1] for row in stored] == [row[0] for row in expected]
    assert [row[0] for row in stored] == [
        0,
        *(start + size for start, _, size, _ in stored[:-1]),
    ]


@pytest.mark.parametrize("file", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(file):
    rng = random.Random(0)
    alphabet = "    \n\t\x1c\x85\xa0 　abst'l.1é—😀"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(5_000)]
    encoder = TextEncoder(read_vocabulary(file).decode())
    for batch in (texts[:3_000], texts[2_000:], texts[:10]):
        assert encoder.encode(pa.array(batch)).to_pylist() == reference_encode(
            batch, file
        )


def test_stripes_are_read_in_parallel_and_indexed_by_id(spark, out, capsys):
    store = TokenStore(spark, out)
    docs = spark.range(6_000).selectExpr("id * 2 AS doc_id", "md5(hex(id)) AS text")
    store.write(docs, BYTE_TOKENIZER, EOS_TOKEN_ID, stripe_bytes=64 << 10)
    (orc_path,) = Path(out, "tokens").glob("*.orc")
    assert orc.ORCFile(orc_path).nstripes > 2
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        assert store.read().select(spark_partition_id()).distinct().count() > 2

    jvm = spark._jvm.org.apache
    hadoop_conf = spark._jsc.hadoopConfiguration()
    options = jvm.orc.OrcFile.readerOptions(hadoop_conf)
    reader = jvm.orc.OrcFile.createReader(jvm.hadoop.fs.Path(str(orc_path)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert all(
        marker in footer for marker in ("ROW_INDEX", "BLOOM_FILTER_UTF8", "DIRECT_V2")
    )

    filtered_df = store.read([4_000, 4_001])
    assert values(filtered_df) == values(store.read().where("doc_id + 0 = 4000"))
    filtered_df.explain("formatted")
    assert "In(doc_id, [4000,4001])" in capsys.readouterr().out

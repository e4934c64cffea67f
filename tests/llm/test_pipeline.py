import tiktoken

import corpus_pipeline
from tests.llm.corpus import collect_by_id, create_documents_df, generate_sentence
from wikiops.llm.bpe import read_ranks


def test_tokenized_output_reflects_every_stage(spark, tokenizers, tmp_path):
    original = generate_sentence(300, "original")
    passage = generate_sentence(60, "passage")
    item = generate_sentence(15, "item")
    long_item = generate_sentence(60, "an item that is cut out as a repeat")
    texts = {
        1: generate_sentence(100, "clean"),
        2: f"Home | News | Contact\n{generate_sentence(100, 'page')}",
        3: "Too short.",
        4: original,
        5: original,
        6: original + " One more sentence.",
        7: f"{generate_sentence(50, 7)}({passage})",
        8: f"[{passage}]{generate_sentence(50, 8)}",
        9: f"{generate_sentence(50, 9)} {item}",
        10: f"{generate_sentence(50, 10)} {long_item} The answer is this.",
        11: f"{long_item} {generate_sentence(50, 11)}",
    }
    create_documents_df(spark, texts.items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark = create_documents_df(spark, [item, long_item]).toDF("item_id", "text")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    ranks = read_ranks(tokenizers / "byte_bpe_50k.tiktoken")
    encoding = tiktoken.Encoding(
        "test", pat_str=".", mergeable_ranks=ranks, special_tokens={}
    )

    encoded = collect_by_id(
        corpus_pipeline.run(spark, str(tmp_path)).filter("decode_to_text"), "token_ids"
    )
    assert {doc_id: encoding.decode(ids) for doc_id, ids in encoded.items()} == {
        1: texts[1],
        2: generate_sentence(100, "page"),
        4: original,
        7: f"{generate_sentence(50, 7)}()",
        8: f"[]{generate_sentence(50, 8)}",
    }

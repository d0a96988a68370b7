import random
import re
from collections import Counter

import pytest

from balcao.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support.frames import collect_multiset, create_df, get_physical_plan

ITEMS_SCHEMA = "item_id long, text string"


def find_overlaps_brute_force(texts, items, config=OverlapConfig()):
    overlaps = Counter()
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            length = min(len(item), config.words)
            max_substitutions = config.substitutions if length == config.words else 0
            ngrams = [
                item[offset : offset + length]
                for offset in range(len(item) - length + 1)
            ]
            for start in range(len(text) - length + 1):
                hamming_distances = (
                    sum(map(str.__ne__, text[start:], ngram)) for ngram in ngrams
                )
                if length >= 7 and min(hamming_distances) <= max_substitutions:
                    overlaps[doc_id, item_id, start, length] = 1
    return overlaps


@pytest.mark.parametrize("filter_cells", [1, 1024])
def test_seed_based_overlap_search_matches_brute_force(spark_at_scale, filter_cells):
    rng = random.Random(0)
    items = [rng.choices("abcdef", k=size) for size in (3, 7, 10, 13, 14, 25, 40)]
    texts = []
    for _ in range(120):
        mutated = [word if rng.random() > 0.15 else "x" for word in rng.choice(items)]
        prefix, suffix = (rng.choices("abcdef", k=rng.randrange(8)) for _ in range(2))
        texts.append(prefix + mutated + suffix)

    benchmark_df = create_df(
        spark_at_scale, ITEMS_SCHEMA, enumerate(map(" ".join, items))
    )
    docs_df = create_documents_df(spark_at_scale, map(" ".join, texts))
    overlaps_df = find_overlaps(docs_df, benchmark_df, filter_cells=filter_cells)
    expected = find_overlaps_brute_force(texts, items)
    assert (
        collect_multiset(overlaps_df, "version.doc_id", "item_id", "start", "length")
        == expected
    )
    assert len(expected) > 100


def test_flag_contamination_ignores_case_and_punctuation_and_deduplicates_items(spark):
    item = generate_text("item", 20)
    benchmark_df = create_df(
        spark, ITEMS_SCHEMA, [(8, item), (9, item.title()), (1, None), (None, "")]
    )
    passage = item.upper().replace(" ", ",\n")
    rows = make_edge_case_rows(passage)
    flags_df = flag_contamination(
        create_df_with_conflicting_columns(spark, rows), benchmark_df
    )
    assert collect_multiset(flags_df) == Counter(
        (doc_id, True, 20, "8") if passage in (text or "") else (doc_id, False, 0, "")
        for doc_id, text in rows
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(flags_df)
    )


def test_drop_contaminated_preserves_clean_rows_when_item_id_is_null(spark):
    item = generate_text("item", 20)
    rows = make_edge_case_rows(item)
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(None, item)])
    decontaminated_df = drop_contaminated(
        create_df_with_conflicting_columns(spark, rows), benchmark_df
    )
    clean_rows = [row for row in rows if item not in (row[1] or "")]
    assert collect_multiset(decontaminated_df) == collect_multiset(
        create_df_with_conflicting_columns(spark, clean_rows)
    )


def test_config_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapConfig(masks=("1111111",))

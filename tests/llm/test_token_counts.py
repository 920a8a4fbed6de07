import numpy as np
import pytest

from cuadre.llm.token_counts import count_tokens, list_token_files
from cuadre.session import configured
from cuadre.sources.literals import literal_frame
from tests.llm.support import with_clashing_columns
from tests.support import LARGE_DATA_CONF, assert_rows_equal

END_TOKEN_ID = 257
RANDOM_TOKEN_IDS = (
    np.random.default_rng(0)
    .choice([1, 256, END_TOKEN_ID], 300, p=[0.4, 0.4, 0.2])
    .tolist()
)


def write_token_files(folder, contents, dtype="<u2"):
    folder.mkdir()
    for index, ids in enumerate(contents):
        np.array(ids, dtype).tofile(folder / f"part {index}.bin")
    return str(folder)


def split_documents_naively(ids):
    documents, start = [], 0
    for position, token in enumerate(ids, 1):
        if token == END_TOKEN_ID or position == len(ids):
            documents.append(
                (len(documents), start, position - start, token == END_TOKEN_ID)
            )
            start = position
    return documents


@pytest.mark.parametrize(
    ("contents", "dtype"),
    [
        pytest.param(
            [
                [END_TOKEN_ID, END_TOKEN_ID, *RANDOM_TOKEN_IDS],
                [],
                [5] * 500,
                [*RANDOM_TOKEN_IDS, END_TOKEN_ID],
            ],
            "<u2",
            id="closed",
        ),
        pytest.param(
            [[*RANDOM_TOKEN_IDS, END_TOKEN_ID], [5] * 30],
            "<u4",
            id="open over several blocks",
        ),
        pytest.param([[5, END_TOKEN_ID, 5]], "<u2", id="open within a block"),
        pytest.param([[5] * 20], "<u2", id="no separator"),
        pytest.param([], "<u2", id="no files"),
    ],
)
def test_counts_tokens_across_block_and_file_boundaries(
    spark, tmp_path, contents, dtype
):
    files_df = list_token_files(
        spark, write_token_files(tmp_path / "50% flat", contents, dtype)
    )
    with configured(spark, LARGE_DATA_CONF):
        counts_df = count_tokens(files_df, END_TOKEN_ID, dtype, block_tokens=7)
        assert_rows_equal(
            counts_df,
            split_documents_naively([token for ids in contents for token in ids]),
        )


def test_ignores_duplicate_and_incomplete_file_entries(spark, tmp_path):
    path = f"{write_token_files(tmp_path / 'flat', [[5, END_TOKEN_ID]])}/part 0.bin"
    file_entries = [(path, 4), (path, 4), (None, 4), (path, None)]
    files_df = with_clashing_columns(
        literal_frame(spark, file_entries, "path string, length bigint")
    )
    assert_rows_equal(count_tokens(files_df, END_TOKEN_ID), [(0, 0, 2, True)])


def test_truncated_token_id_raises(spark, tmp_path):
    files_df = list_token_files(
        spark, write_token_files(tmp_path / "flat", [[1, 2, 3]], "u1")
    )
    with pytest.raises(Exception, match="whole 2-byte ids"):
        count_tokens(files_df, END_TOKEN_ID)

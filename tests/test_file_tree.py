import pytest
from meterwell.sources.file_tree import FileTree
from meterwell.sources.tables import read_table
from tests.rows import values

STDOUT_PATH = "cluster_id=c/hostname=h/is_driver=true/platform/driver/logs/stdout"


@pytest.fixture
def write_tree(tmp_path):
    def write(files: dict[str, bytes]) -> str:
        root = tmp_path / "größe 100%"
        for name, content in files.items():
            (root / name).parent.mkdir(parents=True, exist_ok=True)
            (root / name).write_bytes(content)
        return str(root)

    return write


def test_hidden_and_empty_files_are_not_listed(spark, write_tree):
    visible = ["_key=1/a", "a/b/c/d", "a/e", "top"]
    hidden = ["_SUCCESS", "a/.draft", "a/b/_temporary/x", "a/b/c/d._COPYING_", ".a/b"]
    tree = FileTree.open(
        spark, write_tree({**dict.fromkeys(visible + hidden, b"x"), "empty": b""})
    )
    assert values(tree.files(levels=2), "path") == [
        (f"{tree.root}/{name}",) for name in visible
    ]


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_line_numbers_are_independent_of_split_size(spark, write_tree, split_bytes):
    # The invalid UTF-8 byte is synthetic test data.
    lines = [b"first", b"", "größe\r".encode(), b"long " * 9, b"\xff", b"", b"cut off"]
    tree = FileTree.open(
        spark, write_tree({"file": b"\xef\xbb\xbf" + b"\n".join(lines)})
    )
    lines_df = tree.lines(tree.files(levels=0), split_bytes)
    assert values(lines_df, "line_index", "binary(line)") == list(
        enumerate(lines, start=1)
    )

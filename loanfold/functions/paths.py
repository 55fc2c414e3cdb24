"""Spark SQL expressions that extract file metadata from a path column.

A *batch* is the pair of files loaded together for one quarter in one directory, such as
``/data/standard/2016Q3``. Loan ids are unique only within a batch.
"""


def file_name(path: str = "src_path") -> str:
    return f"substring_index({path}, '/', -1)"


def folder(path: str = "src_path") -> str:
    """Extract the directory with its trailing slash. Slicing bytes is cheaper than characters."""
    length = f"octet_length({path}) - octet_length({file_name(path)})"
    return f"string(substr(binary({path}), 1, {length}))"


def suffix_position(path: str = "src_path") -> str:
    """Find the 1-based position of the first ``.txt`` in the file name, or 0 if absent."""
    return f"instr({file_name(path)}, '.txt')"


def quarter(path: str = "src_path") -> str:
    """Extract the six characters before ``.txt``, or an empty string if there are fewer."""
    position = suffix_position(path)
    return f"if({position} > 6, substr({file_name(path)}, {position} - 6, 6), '')"


def kind(path: str = "src_path") -> str:
    return f"if(instr({file_name(path)}, 'time') > 1, 'monthly', 'static')"


def batch(path: str = "src_path") -> str:
    """Build the batch name from the directory and quarter.

    The expression is non-nullable, so using it as a join key does not push a null check down to the
    scan, which would evaluate it a second time.
    """
    return f"concat_ws('', {folder(path)}, {quarter(path)})"


def quarter_and_folder(batch_name: str) -> tuple[str, str]:
    """Split a batch name, given as a Python string, into its quarter and directory."""
    directory, slash, quarter_name = batch_name.rpartition("/")
    return quarter_name, directory + slash


def is_non_standard(path: str = "src_path") -> str:
    return f"contains({path}, 'excl')"


def standard_flag(path: str = "src_path") -> str:
    """Build a flag that is N if the path belongs to the non-standard dataset, otherwise Y."""
    return f"if({is_non_standard(path)}, 'N', 'Y')"

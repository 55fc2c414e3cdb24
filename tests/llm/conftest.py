import duckdb
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanfold.llm.jobs import TOKENIZER_FILE
from loanfold.llm.tokenizer import tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_file():
    return tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Return a reference encoder that tokenizes a whole text directly with ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_sql(sample):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
    return lambda sql: pa.table(connection.sql(sql))


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan

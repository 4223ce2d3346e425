import pytest


@pytest.fixture
def stored(tmp_path_factory):
    """Provide a function that writes named DataFrames to Parquet and returns the directory."""

    def write_tables(**tables):
        data_dir = tmp_path_factory.mktemp("corpus")
        for name, df in tables.items():
            df.write.parquet(f"{data_dir}/{name}.parquet")
        return str(data_dir)

    return write_tables

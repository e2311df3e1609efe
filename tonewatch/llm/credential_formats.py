"""Generate fake credentials in publicly documented formats as labelled secret-scanning examples."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ALPHANUMERIC = string.ascii_letters + string.digits
_URL_SAFE = _ALPHANUMERIC + "-_"
_BASE32 = string.ascii_uppercase + "234567"
_UPPER_HEX = string.digits + "ABCDEF"

# Credential kind -> (possible prefixes, random suffix alphabet, possible suffix lengths).
CREDENTIAL_FORMATS = {
    "aws_session_key": (["ASIA"], _BASE32, [16]),
    "github_token": (["ghp_", "gho_", "ghs_"], _ALPHANUMERIC, [36]),
    "gitlab_token": (["glpat-"], _URL_SAFE, [20]),
    "google_api_key": (["AIza"], _URL_SAFE, [35]),
    "npm_token": (["npm_"], _ALPHANUMERIC, [36]),
    "stripe_key": (["sk_live_", "rk_live_"], _ALPHANUMERIC, [24]),
    "upper_hex": ([""], _UPPER_HEX, [32, 40, 64]),
}


def generate_fake_credential(kind: str, rng: random.Random) -> str:
    """Return a random string in one of the ``CREDENTIAL_FORMATS``. It is not a real credential."""
    prefixes, alphabet, lengths = CREDENTIAL_FORMATS[kind]
    return rng.choice(prefixes) + "".join(rng.choices(alphabet, k=rng.choice(lengths)))


def generate_fake_credentials(
    spark: SparkSession, n_per_kind: int = 500, seed: int = 0
) -> DataFrame:
    """Return ``n_per_kind`` fake credentials per format, with ``kind`` and ``secret`` columns."""
    rng = random.Random(seed)
    kinds = [kind for kind in CREDENTIAL_FORMATS for _ in range(n_per_kind)]
    secrets = [generate_fake_credential(kind, rng) for kind in kinds]
    return spark.createDataFrame(pa.table({"kind": kinds, "secret": secrets}))

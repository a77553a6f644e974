"""Object-storage settings for the S3 protocol (``s3a://`` paths).

Readers and writers take any Hadoop URI, so pointing a job at object storage
is a matter of session configuration.  ``s3a_options`` turns endpoint and
credential settings into the ``spark.hadoop.fs.s3a.*`` options a session
builder accepts; TLS stays on unless the caller turns it off.
"""

from __future__ import annotations


def s3a_options(
    endpoint: str,
    access_key: str | None = None,
    secret_key: str | None = None,
    path_style: bool = True,
    tls: bool = True,
) -> dict[str, str]:
    """Session options for an S3-compatible endpoint."""
    opts = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(tls).lower(),
    }
    if access_key is not None:
        opts["spark.hadoop.fs.s3a.access.key"] = access_key
    if secret_key is not None:
        opts["spark.hadoop.fs.s3a.secret.key"] = secret_key
    return opts

"""Session-level settings: the pseudonymization secret and the shared work folder."""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

SECRET_CONF = "spark.veilkit.secret"
# Only for demonstrations and tests; real runs set spark.veilkit.secret.
DEMO_SECRET = "veilkit-demo-secret"

log = logging.getLogger("veilkit")


def session_secret(spark: SparkSession) -> str:
    """The secret from ``spark.veilkit.secret``, or the demo secret with a warning."""
    secret = spark.conf.get(SECRET_CONF, None)
    if not secret:
        log.warning("%s is not set; using the demo secret (fakes are guessable)", SECRET_CONF)
        return DEMO_SECRET
    return secret


def secret_fingerprint(secret: str) -> str:
    return hashlib.sha256(("fingerprint:" + secret).encode("utf-8")).hexdigest()[:12]


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the path set in ``spark.checkpoint.dir``.

    The path itself is used, not the subfolder Spark makes in it for each
    application, so a later session finds what an earlier one finished. Without
    that setting a fresh folder is made, but only where driver and executors
    share one machine.

    Raises:
        ValueError: the setting is missing and the session runs on a cluster.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    current = configured or sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="veilkit-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_root(spark), "veilkit", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the work root."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])

"""Decode a binary column of image files in the JVM.

Spark's image data source reads files but not binary columns, and does not detect truncated JPEGs. This module
instead uses a small Java UDF that calls the same underlying codecs, ``javax.imageio``. The UDF is compiled once
per application by Janino, which ships with Spark, so there is nothing to build or install and decoding is
consistent across executors.
"""

from __future__ import annotations

import threading
import weakref
import zipfile
from importlib import resources
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function

UNREADABLE = "unreadable"
DECODED_SCHEMA = "file_format string, height int, width int, pixels binary"

_DECODER_CLASS = "PictureDecoder"
_UDF_NAME = "riskloom_decode_picture"

_registered_sessions = weakref.WeakSet()
_decoders = weakref.WeakKeyDictionary()
_compile_lock = threading.Lock()


def decode_picture(spark: SparkSession, content_col: str) -> Column:
    """Decode a complete PNG or JPEG into a struct of ``file_format``, ``height``, ``width`` and RGB ``pixels``.

    For any other input, including null, the format is "unreadable" and the remaining fields are null.
    """
    with _compile_lock:
        if spark.sparkContext not in _decoders:
            _decoders[spark.sparkContext] = _compile_decoder(spark)
        if spark not in _registered_sessions:
            return_type = (
                spark._jsparkSession.sessionState()
                .sqlParser()
                .parseTableSchema(DECODED_SCHEMA)
            )
            spark._jsparkSession.udf().register(
                _UDF_NAME, _decoders[spark.sparkContext], return_type
            )
            _registered_sessions.add(spark)
    return call_function(_UDF_NAME, content_col)


def _compile_decoder(spark: SparkSession) -> JavaObject:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        resources.files(__package__)
        .joinpath(f"{_DECODER_CLASS}.java")
        .read_text("utf-8")
    )
    jar_path = Path(SparkFiles.getRootDirectory(), f"{_DECODER_CLASS}.jar")
    with zipfile.ZipFile(jar_path, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
    spark._jsparkSession.sessionState().resourceLoader().addJar(jar_path.as_uri())
    return (
        spark._jsparkSession.sharedState()
        .jarClassLoader()
        .loadClass(f"riskloom.{_DECODER_CLASS}")
        .newInstance()
    )

"""Tests that all valid PNG and JPEG variants decode to RGB and that corrupt files never fail a job."""

import random
import struct
import zlib

import numpy as np
import pytest

from riskloom.functions.decoding import decode_picture
from riskloom.kernels.png import SIGNATURE, encode_png
from riskloom.operators.pictures import map_images
from tests import brute_force
from tests.support import collect_dicts, executed_plan, make_df, stored

ROWS, COLUMNS = np.indices((37, 53))
PATTERN = np.stack(
    [4 * COLUMNS, 6 * ROWS, 128 + 90 * np.sin(ROWS / 4) * np.cos(COLUMNS / 5)], axis=2
).astype(np.uint8)


@pytest.fixture(scope="module")
def java(spark):
    return spark._jvm


def decode_files(spark, files):
    """Decode each file with Spark and return its format and pixel array."""
    decoded_df = make_df(spark, "data binary", *zip(files)).select(
        decode_picture(spark, "data").alias("found")
    )
    return [
        (
            file_format,
            pixels and np.frombuffer(pixels, np.uint8).reshape(height, width, 3),
        )
        for file_format, height, width, pixels in (
            row["found"].values() for row in collect_dicts(decoded_df)
        )
    ]


def make_solid_jpeg(channel_values, transform):
    """Build an 8x8 solid-colour JPEG with an Adobe marker and the given channel values."""

    def make_segment(marker, payload):
        return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload

    # Four-bit Huffman codes give the size of each DC coefficient; the one-bit code 0 is end-of-block.
    bits = ""
    for dc in (8 * (value - 128) for value in channel_values):
        size = abs(dc).bit_length()
        bits += f"{size:04b}{dc if dc > 0 else dc + 2**size - 1:0{size}b}0"
    bits += "1" * (-len(bits) % 8)
    channels = range(1, len(channel_values) + 1)
    segments = [
        make_segment(0xEE, b"Adobe" + struct.pack(">HHHB", 100, 0, 0, transform)),
        make_segment(0xDB, bytes([0] + [1] * 64)),
        make_segment(
            0xC0,
            struct.pack(">BHHB", 8, 8, 8, len(channel_values))
            + b"".join(bytes([n, 0x11, 0]) for n in channels),
        ),
        make_segment(0xC4, bytes([0, 0, 0, 0, 12] + [0] * 12 + list(range(12)))),
        make_segment(0xC4, bytes([0x10, 1] + [0] * 16)),
        make_segment(
            0xDA,
            bytes(
                [
                    len(channel_values),
                    *(part for n in channels for part in (n, 0)),
                    0,
                    63,
                    0,
                ]
            ),
        ),
    ]
    scan = int(bits, 2).to_bytes(len(bits) // 8, "big").replace(b"\xff", b"\xff\0")
    return b"\xff\xd8" + b"".join(segments) + scan + b"\xff\xd9"


def java_encode(java, file_format, image_type, progressive=False, restart_interval=0):
    """Encode ``PATTERN`` with Java ImageIO from a ``BufferedImage`` of the given type."""
    imageio = java.javax.imageio
    buffered_image_cls = java.java.awt.image.BufferedImage
    source = imageio.ImageIO.read(
        java.java.io.ByteArrayInputStream(encode_png(PATTERN))
    )
    image = buffered_image_cls(
        53, 37, getattr(buffered_image_cls, f"TYPE_{image_type}")
    )
    image.setRGB(0, 0, 53, 37, source.getRGB(0, 0, 53, 37, None, 0, 53), 0, 53)

    writer = imageio.ImageIO.getImageWritersByFormatName(file_format).next()
    output = java.java.io.ByteArrayOutputStream()
    options = writer.getDefaultWriteParam()
    options.setProgressiveMode(int(progressive))
    metadata = None
    if restart_interval:
        metadata = writer.getDefaultImageMetadata(
            imageio.ImageTypeSpecifier(image), options
        )
        tree = metadata.getAsTree("javax_imageio_jpeg_image_1.0")
        marker = imageio.metadata.IIOMetadataNode("dri")
        marker.setAttribute("interval", str(restart_interval))
        tree.getLastChild().appendChild(marker)
        metadata.setFromTree("javax_imageio_jpeg_image_1.0", tree)
    stream = imageio.stream.MemoryCacheImageOutputStream(output)
    writer.setOutput(stream)
    writer.write(None, imageio.IIOImage(image, None, metadata), options)
    stream.close()
    return bytes(output.toByteArray())


def make_png(header, scanlines):
    chunks = [
        b"IHDR" + struct.pack(">IIBBBBB", *header, 0, 0, 0),
        b"IDAT" + zlib.compress(scanlines),
        b"IEND",
    ]
    return SIGNATURE + b"".join(
        struct.pack(f">I{len(c)}sI", len(c) - 4, c, zlib.crc32(c)) for c in chunks
    )


def test_format_variants_and_stored_images_match_reference_decoder(spark, java, tiny):
    image_types = [
        "INT_RGB",
        "INT_ARGB",
        "BYTE_GRAY",
        "USHORT_GRAY",
        "BYTE_INDEXED",
        "BYTE_BINARY",
    ]
    files = [
        java_encode(java, "png", image_type, interlaced)
        for image_type in image_types
        for interlaced in (False, True)
    ]
    jpeg_modes = [(False, 0), (True, 0), (False, 5)]
    files += [
        java_encode(java, "jpeg", image_type, *mode)
        for image_type in ("INT_RGB", "BYTE_GRAY")
        for mode in jpeg_modes
    ]
    files += [row["file_bytes"] for row in stored(tiny, "image_files")]
    decoded = decode_files(spark, files)
    assert [file_format for file_format, _ in decoded[:18]] == 12 * ["png"] + 6 * [
        "jpeg"
    ] and np.array_equal(decoded[0][1], PATTERN)
    for (file_format, pixels), (expected_format, expected) in zip(
        decoded, map(brute_force.decode_picture, files)
    ):
        assert file_format == expected_format and np.array_equal(pixels, expected)


def test_colour_conversion_matches_hand_computed_values(spark):
    cases = {
        "RGB": (make_solid_jpeg([200, 60, 30], transform=0), [200, 60, 30]),
        "YCbCr": (make_solid_jpeg([76, 85, 255], transform=1), [254, 0, 0]),
        "CMYK, stored inverted": (
            make_solid_jpeg([200, 60, 30, 51], transform=0),
            [40, 12, 6],
        ),
        "transparent": (make_png((1, 1, 8, 6), bytes([0, 9, 8, 7, 0])), [9, 8, 7]),
        "grey with alpha": (make_png((1, 1, 8, 4), bytes([0, 77, 3])), [77, 77, 77]),
        "two-bit grey": (
            make_png((1, 1, 2, 0), bytes([0, 0b10000000])),
            [170, 170, 170],
        ),
    }
    for (name, (_, colour)), (_, pixels) in zip(
        cases.items(), decode_files(spark, [data for data, _ in cases.values()])
    ):
        assert (pixels == colour).all(), name


@pytest.fixture(scope="module")
def whole_files(java):
    return [
        encode_png(PATTERN),
        *(java_encode(java, "jpeg", "INT_RGB", progressive) for progressive in (0, 1)),
    ]


def test_truncated_files_are_unreadable(spark, whole_files):
    files = [
        data[:end]
        for data in whole_files
        for end in (*range(0, len(data), 7), len(data) - 1)
    ]
    files += [
        whole_files[1][:-100] + whole_files[1][-2:],
        None,
        make_png((40_000, 15_000, 8, 2), bytes(100)),
    ]
    assert {file_format for file_format, _ in decode_files(spark, files)} == {
        "unreadable"
    }


def test_corrupt_files_never_raise(spark, whole_files):
    # Simulate corruption by overwriting a few random bytes of each valid file.
    rng = random.Random(0)
    files = [bytearray(data) for data in whole_files * 200]
    for data in files:
        for _ in range(rng.randint(1, 4)):
            data[rng.randrange(800)] = rng.randrange(256)
    assert all(
        (file_format == "unreadable") == (pixels is None)
        for file_format, pixels in decode_files(spark, map(bytes, files))
    )


def test_image_size_plan_decodes_once_without_python_udfs(spark, tiny):
    plan = executed_plan(map_images(spark.read.parquet(f"{tiny}/image_files.parquet")))
    assert "Arrow" not in plan and plan.count("decode_picture") == 1

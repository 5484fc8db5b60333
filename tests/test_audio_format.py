"""FLAC headers, made up for the test."""

from __future__ import annotations

from memoflow.operators.quality import audio_format_problems


def flac(rate: int, channels: int, samples: int, first_block: int = 0x80, length: int = 34) -> bytes:
    numbers = (rate << 44) | (channels - 1 << 41) | (15 << 36) | samples
    return b"fLaC" + bytes([first_block]) + length.to_bytes(3, "big") + bytes(10) + numbers.to_bytes(8, "big") + bytes(16)


def test_problem_of_each_header(spark):
    audio = [
        None,
        b"",
        flac(16000, 1, 99),
        flac(16000, 1, 0, first_block=0) + b"rest",
        flac(44100, 2, (1 << 36) - 1),
        flac(16000, 8, 0),
        flac(0, 1, 5),
        flac(44100, 2, 9)[:41],
        flac(44100, 2, 9, first_block=4),
        flac(44100, 2, 9, length=33),
        b"x" + flac(44100, 2, 9),
    ]
    rows = spark.createDataFrame([("f", i, a) for i, a in enumerate(audio)], "file string, recording_id long, audio binary")
    found = {r["recording_id"]: tuple(r)[2:] for r in audio_format_problems(rows).collect()}
    assert found == {
        0: ("missing", None, None, None),
        4: ("format", 44100, 2, ((1 << 36) - 1) / 44100),
        5: ("format", 16000, 8, None),
        6: ("format", 0, 1, None),
        **{i: ("not_flac", None, None, None) for i in (1, 7, 8, 9, 10)},
    }

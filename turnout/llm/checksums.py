"""Vectorized masked CRC-32C checksums for batches of byte strings."""

from collections.abc import Sequence

import numpy as np

# The reflected Castagnoli polynomial, and the masking constant that record files add to a rotated checksum.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

# This prefix advances a zeroed register to the standard initial value of all ones. Zero bytes before it have
# no effect, so a message can be left-padded to any length.
CRC_INIT_PREFIX = bytes.fromhex("54641f64")


def _advance(registers: np.ndarray, num_bits: int) -> np.ndarray:
    for _ in range(num_bits):
        registers = (registers >> 1) ^ ((registers & 1) * np.uint32(POLYNOMIAL))
    return registers


CRC_TABLE_16_BIT = _advance(np.arange(1 << 16, dtype=np.uint32), 16)


def _update_registers(registers: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Update every CRC register with one 16-bit word from each of ``columns``."""
    for column in columns:
        registers = (registers >> 16) ^ CRC_TABLE_16_BIT.take(
            registers.astype(np.uint16) ^ column
        )
    return registers


def crc32c(messages: Sequence[bytes], lane_bytes: int = 256) -> np.ndarray:
    """Compute the CRC-32C of each message.

    Messages are split into fixed-size lanes whose CRCs are computed in one vectorized pass. CRCs are linear, so
    lanes are combined by advancing the running CRC by one lane length and XORing it with the next lane's CRC.
    """
    lane_counts = [
        -(-(len(message) + len(CRC_INIT_PREFIX)) // lane_bytes) for message in messages
    ]
    padded = b"".join(
        (CRC_INIT_PREFIX + message).rjust(n * lane_bytes, b"\0")
        for message, n in zip(messages, lane_counts, strict=True)
    )
    columns = np.frombuffer(padded, "<u2").reshape(-1, lane_bytes // 2).T
    lane_crcs = iter(
        _update_registers(np.zeros(sum(lane_counts), np.uint32), columns).tolist()
    )

    byte_registers = np.arange(256, dtype=np.uint32) << np.array(
        [[0], [8], [16], [24]], np.uint32
    )
    table0, table1, table2, table3 = _update_registers(
        byte_registers, np.zeros(lane_bytes // 2, np.uint16)
    ).tolist()
    checksums = []
    for num_lanes in lane_counts:
        crc = 0
        for _ in range(num_lanes):
            shifted_crc = (
                table0[crc & 255]
                ^ table1[crc >> 8 & 255]
                ^ table2[crc >> 16 & 255]
                ^ table3[crc >> 24]
            )
            crc = shifted_crc ^ next(lane_crcs)
        checksums.append(crc)
    return ~np.array(checksums, np.uint32)


def masked_crc32c(messages: Sequence[bytes], lane_bytes: int = 256) -> list[bytes]:
    """Return CRCs masked for storage: rotated and offset so that they stay reliable for data with embedded CRCs."""
    checksums = crc32c(messages, lane_bytes)
    return [
        value.to_bytes(4, "little")
        for value in (
            ((checksums >> 15) | (checksums << 17)) + np.uint32(MASK_DELTA)
        ).tolist()
    ]

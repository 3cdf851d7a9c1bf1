"""NumPy image kernels called inside Arrow-batched Spark tasks.

Images use the layout of Spark's image source: row-major bytes, interleaved
channels, grey (1 channel) or BGR / BGRA (3 / 4 channels, blue first). The
kernels work on one decoded image at a time; Spark distributes the images.
"""

from __future__ import annotations

import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa


def decode_rgb(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """(H, W, 3) uint8 RGB. Grey repeats its byte in all three channels."""
    a = np.frombuffer(data, dtype=np.uint8, count=height * width * channels).reshape(height, width, channels)
    if channels == 1:
        return np.repeat(a, 3, axis=2)
    return a[:, :, 2::-1] if channels >= 3 else np.repeat(a[:, :, :1], 3, axis=2)


def encode_bgr(rgb: np.ndarray) -> bytes:
    """Interleaved BGR bytes (Spark image mode 16) of an RGB array."""
    return np.ascontiguousarray(rgb[:, :, ::-1]).astype(np.uint8).tobytes()


def channel_moments(rgb: np.ndarray) -> list[tuple[int, float, float, int, int]]:
    """Per RGB channel: pixel count, mean, population std, sum, sum of squares."""
    out = []
    for c in range(3):
        x = rgb[:, :, c].astype(np.int64).ravel()
        xf = x.astype(np.float64)
        out.append((int(x.size), float(xf.mean()), float(xf.std()), int(x.sum()), int((x * x).sum())))
    return out


def flip_lr(data: bytes, height: int, width: int, channels: int) -> bytes:
    """Mirror left to right, keeping each pixel's channel bytes together."""
    a = np.frombuffer(data, dtype=np.uint8, count=height * width * channels).reshape(height, width, channels)
    return np.ascontiguousarray(a[:, ::-1, :]).tobytes()


@lru_cache(maxsize=1024)
def _triangle_weights(in_size: int, out_size: int, start: float = 0.0, span: float | None = None) -> np.ndarray:
    """(out, in) weights of an antialiased bilinear resample of the input
    interval [start, start + span) to ``out_size`` pixels: a triangle filter
    widened by the downscale factor, each row normalized."""
    span = float(in_size) if span is None else float(span)
    scale = span / out_size
    support = max(scale, 1.0)
    w = np.zeros((out_size, in_size), dtype=np.float64)
    for i in range(out_size):
        center = start + (i + 0.5) * scale
        lo = max(int(np.floor(center - support + 0.5)), 0)
        hi = min(int(np.floor(center + support + 0.5)), in_size)
        j = np.arange(lo, hi)
        k = np.clip(1.0 - np.abs((j + 0.5 - center) / support), 0.0, None)
        s = k.sum()
        if s > 0:
            w[i, lo:hi] = k / s
    return w


def resize(rgb: np.ndarray, out_h: int, out_w: int, box: tuple[float, float, float, float] | None = None) -> np.ndarray:
    """Antialiased bilinear resize of an (H, W, 3) uint8 image, ignoring the
    aspect ratio. ``box`` = (top, left, height, width) crops first: pixels
    outside it have no influence."""
    top, left, bh, bw = box if box is not None else (0.0, 0.0, *map(float, rgb.shape[:2]))
    rgb = rgb[int(top) : int(np.ceil(top + bh)), int(left) : int(np.ceil(left + bw))]
    h, w = rgb.shape[:2]
    top, left = top % 1, left % 1
    wy = _triangle_weights(h, out_h, top, bh)
    wx = _triangle_weights(w, out_w, left, bw)
    rows = (wy @ rgb.astype(np.float64).reshape(h, w * 3)).reshape(out_h, w, 3)
    # one large product a channel is much faster than a small one for every row
    planes = [_u8(np.ascontiguousarray(rows[:, :, c]) @ wx.T).astype(np.uint8) for c in range(3)]
    return np.stack(planes, axis=2)


def _levels(mean, std) -> np.ndarray:
    """(3, 256) tensor values of each byte in each channel: computed once instead of for every pixel."""
    return to_tensor(np.repeat(np.arange(256)[:, None, None], 3, axis=2), mean, std).reshape(3, 256)


def to_tensor(rgb: np.ndarray, mean=(0.0, 0.0, 0.0), std=(1.0, 1.0, 1.0)) -> np.ndarray:
    """Channel-first float32 tensor of (p / 255 - mean_c) / std_c. Floating-point pixels are on the
    0-1 scale already."""
    if rgb.dtype == np.uint8:
        return np.concatenate([level[rgb[:, :, c]].ravel() for c, level in enumerate(_levels(mean, std))])
    # computed in double precision, rounded once to float32 at the end
    x = rgb.astype(np.float64).transpose(2, 0, 1) / (1.0 if rgb.dtype.kind == "f" else 255.0)
    m = np.asarray(mean, dtype=np.float64).reshape(3, 1, 1)
    s = np.asarray(std, dtype=np.float64).reshape(3, 1, 1)
    return ((x - m) / s).astype(np.float32).ravel()


def _steps(planes: np.ndarray) -> np.ndarray:
    """Bytes of (channels, height, width) as differences from the ones above and to the left."""
    return np.diff(np.diff(planes, axis=1, prepend=np.uint8(0)), axis=2, prepend=np.uint8(0))


def _from_steps(steps: np.ndarray) -> np.ndarray:
    return steps.cumsum(axis=2, dtype=np.uint8).cumsum(axis=1, dtype=np.uint8)


def pack_pixels(data: bytes, height: int, width: int, channels: int) -> bytes:
    """An image's interleaved bytes, compressed without loss."""
    planes = np.moveaxis(np.frombuffer(data, np.uint8).reshape(height, width, channels), 2, 0)
    return struct.pack("<3I", height, width, channels) + pa.compress(_steps(planes).tobytes(), codec="zstd", asbytes=True)


def unpack_pixels(packed: bytes) -> bytes:
    """The interleaved bytes of an image packed by ``pack_pixels``."""
    height, width, channels = struct.unpack_from("<3I", packed)
    size = height * width * channels
    data = pa.decompress(packed[struct.calcsize("<3I") :], decompressed_size=size, codec="zstd", asbytes=True)
    return np.moveaxis(_from_steps(np.frombuffer(data, np.uint8).reshape(channels, height, width)), 0, 2).tobytes()


def pack_tensor(tensor: np.ndarray, height: int, width: int) -> bytes:
    """A channel-first float32 tensor, compressed without loss. Channels made from bytes have at most 256
    values, so the pixels' ranks among them are stored, as differences from the pixels above and to the left."""
    bits = _ordered_bits(tensor).reshape(-1, height * width)
    levels = [np.unique(b) for b in bits]
    if max(map(len, levels)) <= 256:
        ranks = np.stack([np.searchsorted(v, b) for v, b in zip(levels, bits)]).astype(np.uint8)
        return _pack_ranks(levels, ranks.reshape(-1, height, width))
    return _packed(False, bits.tobytes(), len(bits), height, width)


def pack_image_tensor(rgb: np.ndarray, mean, std) -> bytes:
    """``pack_tensor`` of an image's ``to_tensor``. Bytes have 256 values a channel, so those are
    ranked instead of all pixels."""
    if rgb.dtype != np.uint8:
        return pack_tensor(to_tensor(rgb, mean, std), *rgb.shape[:2])
    levels, ranks = [], []
    for bits, plane in zip(_ordered_bits(_levels(mean, std)), np.ascontiguousarray(np.moveaxis(rgb, 2, 0))):
        found = np.bincount(plane.ravel(), minlength=256) > 0
        values, order = np.unique(bits[found], return_inverse=True)
        rank = np.zeros(256, np.uint8)
        rank[found] = order
        levels.append(values)
        ranks.append(rank.take(plane))
    return _pack_ranks(levels, np.stack(ranks))


def _ordered_bits(tensor: np.ndarray) -> np.ndarray:
    """float32 values as integers in the order of the numbers."""
    bits = tensor.astype("<f4").view("<i4")
    return bits ^ ((bits >> 31) & 0x7FFFFFFF)


def _pack_ranks(levels: list[np.ndarray], ranks: np.ndarray) -> bytes:
    table = np.stack([np.pad(v, (0, 256 - len(v)), "edge") for v in levels])
    return _packed(True, table.tobytes() + _steps(ranks).tobytes(), *ranks.shape)


def _packed(ranked: bool, data: bytes, channels: int, height: int, width: int) -> bytes:
    return struct.pack("<?4I", ranked, channels, height, width, len(data)) + pa.compress(data, codec="zstd", asbytes=True)


def unpack_tensor(packed: bytes) -> np.ndarray:
    """The float32 values of a tensor packed by ``pack_tensor``."""
    ranked, channels, height, width, size = struct.unpack_from("<?4I", packed)
    data = pa.decompress(packed[struct.calcsize("<?4I") :], decompressed_size=size, codec="zstd", asbytes=True)
    if ranked:
        steps = np.frombuffer(data, np.uint8, offset=channels * 1024).reshape(channels, height, width)
        ranks = _from_steps(steps)
        levels = np.frombuffer(data, "<i4", count=channels * 256).reshape(channels, 256)
        bits = np.concatenate([v[r.ravel()] for v, r in zip(levels, ranks)])
    else:
        bits = np.frombuffer(data, "<i4")
    return (bits ^ ((bits >> 31) & 0x7FFFFFFF)).view("<f4")


def stretch_contrast(rgb: np.ndarray) -> np.ndarray:
    """Pixels spread over the whole range from 0 to 1: the darkest value of the image becomes 0, the
    brightest 1. An image of one value becomes 0."""
    low, high = float(rgb.min()), float(rgb.max())
    return (rgb - low) / ((high - low) or 1.0)


def _grey(x: np.ndarray) -> np.ndarray:
    r, g, b = np.moveaxis(np.broadcast_to(x, (*x.shape[:2], 3)), 2, 0)
    return r * 0.299 + g * 0.587 + b * 0.114


def _u8(x: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(x), 0, 255)


def _rgb_to_hsv(x: np.ndarray) -> np.ndarray:
    r, g, b = x[..., 0], x[..., 1], x[..., 2]
    mx, mn = x.max(-1), x.min(-1)
    d = mx - mn
    h = np.zeros_like(mx)
    nz = d > 0
    rc = np.where(nz, (mx - r) / np.where(nz, d, 1), 0)
    gc = np.where(nz, (mx - g) / np.where(nz, d, 1), 0)
    bc = np.where(nz, (mx - b) / np.where(nz, d, 1), 0)
    h = np.where(r == mx, bc - gc, np.where(g == mx, 2.0 + rc - bc, 4.0 + gc - rc))
    h = np.where(nz, (h / 6.0) % 1.0, 0.0)
    s = np.where(mx > 0, d / np.where(mx > 0, mx, 1), 0.0)
    return np.stack([h, s, mx], -1)


def _hsv_to_rgb(x: np.ndarray) -> np.ndarray:
    h, s, v = x[..., 0], x[..., 1], x[..., 2]
    i = np.floor(h * 6.0)
    f = h * 6.0 - i
    p, q, t = v * (1 - s), v * (1 - s * f), v * (1 - s * (1 - f))
    i = i.astype(np.int64) % 6
    choices = [(v, t, p), (q, v, p), (p, v, t), (p, q, v), (t, p, v), (v, p, q)]
    out = np.zeros(h.shape + (3,))
    for k, (a, b, c) in enumerate(choices):
        m = i == k
        out[m, 0], out[m, 1], out[m, 2] = a[m], b[m], c[m]
    return out


def color_jitter(rgb: np.ndarray, brightness: float, contrast: float, saturation: float, hue: float, order) -> np.ndarray:
    """Apply brightness, contrast and saturation factors and a hue shift (a
    fraction of the colour wheel) in the given order of step ids 0..3,
    rounding to bytes after each step."""
    grey = (rgb == rgb[:, :, :1]).all()  # one channel stands for all three, and has no hue
    x = (rgb[:, :, :1] if grey else rgb).astype(np.float64)
    for step in order:
        if step == 0:
            x = _u8(x * brightness)
        elif step == 1:
            mean = np.rint(_grey(x).mean())
            x = _u8(mean + contrast * (x - mean))
        elif step == 2:
            g = _grey(x)[:, :, None]
            x = _u8(g + saturation * (x - g))
        elif not grey:
            hsv = _rgb_to_hsv(x / 255.0)
            hsv[..., 0] = (hsv[..., 0] + hue) % 1.0
            x = _u8(_hsv_to_rgb(hsv) * 255.0)
    return np.repeat(x.astype(np.uint8), 3, axis=2) if grey else x.astype(np.uint8)


def crop_box(height: int, width: int, rng: np.random.Generator, scale=(0.85, 1.0), ratio=(3 / 4, 4 / 3)):
    """A random (top, left, h, w) box of ``scale`` of the area at an aspect
    ratio in ``ratio`` (log-uniform); ten tries, then a centred box with the
    ratio clamped."""
    area = height * width
    lr = np.log(ratio[0]), np.log(ratio[1])
    for _ in range(10):
        target = area * rng.uniform(scale[0], scale[1])
        ar = np.exp(rng.uniform(lr[0], lr[1]))
        w = int(round(np.sqrt(target * ar)))
        h = int(round(np.sqrt(target / ar)))
        if 0 < w <= width and 0 < h <= height:
            top = int(rng.integers(0, height - h + 1))
            left = int(rng.integers(0, width - w + 1))
            return top, left, h, w
    in_ratio = width / height
    if in_ratio < ratio[0]:
        w, h = width, int(round(width / ratio[0]))
    elif in_ratio > ratio[1]:
        h, w = height, int(round(height * ratio[1]))
    else:
        w, h = width, height
    return (height - h) // 2, (width - w) // 2, h, w


def jitter_params(rng: np.random.Generator, strength: float = 0.2):
    """Brightness, contrast and saturation factors in [1 - s, 1 + s], a hue
    shift in [-s, s] and a random order of the four steps."""
    b, c, s = (rng.uniform(1 - strength, 1 + strength) for _ in range(3))
    h = rng.uniform(-strength, strength)
    return b, c, s, h, list(rng.permutation(4))

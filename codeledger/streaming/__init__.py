"""Structured Streaming jobs. Each stores its checkpoint and outputs under one root directory.

No job uses a watermark: releases and claims can arrive arbitrarily late and must still be counted.
"""

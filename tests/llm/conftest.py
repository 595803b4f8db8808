"""Lets Spark's Python workers import the library."""

import os
from pathlib import Path

os.environ["PYTHONPATH"] = f"{Path(__file__).resolve().parents[2]}:{os.environ.get('PYTHONPATH', '')}"

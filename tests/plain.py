"""Plain-Python statements of the line semantics, used as brute-force checks."""

import re

TOKEN_DELIM = re.compile(r"[^A-Za-z0-9_]+")


def clean(line: str, line_no: int | None = None) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 and line.startswith("\ufeff"):
        line = line[1:]
    return line


def java_split(text: str, sep: str = ",") -> list[str]:
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens(text):
    if text is None:
        return []
    if text == "":
        return [""]
    parts = TOKEN_DELIM.split(text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def decode(raw):
    return None if raw is None else bytes(raw).decode("utf-8", "replace")


def results(status, body) -> str:
    if status == 200:
        return (body or "").replace("\r", "").replace("\n", "")
    return ""


def recorded_answer(replies: dict, query: str):
    if query in replies:
        return replies[query]
    return 200, query[::-1]

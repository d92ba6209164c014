"""Reference SQL texts kept beside the operators they describe."""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` shipped inside ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def over_report(body: str) -> str:
    """``body`` with the conversation report's SQL bound to the name ``report``."""
    report = load_sql("parley.operators", "conversation_report")
    lines = [line for line in body.splitlines() if not line.lstrip().startswith("--")]
    text = "\n".join(lines).lstrip()
    if text[:5].upper() == "WITH ":
        text = ",\n" + text[5:]
    else:
        text = "\n" + text
    return f"WITH report AS (\n{report}\n){text}"

"""SQL quoting helpers, used where one SQL expression replaces hundreds of Column calls."""


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

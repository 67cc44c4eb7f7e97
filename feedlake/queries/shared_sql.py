"""Building blocks of the DuckDB statements that restate the queries."""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
URL_AUTHORITY_PATTERN = "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)"
BOILERPLATE_PATTERN = r"^(Ostrel Vale, QV|Neighbours \(and guests\) of Dunmarrow\.|New in Veldmoor\? Say hello!)"


def trimmed(text: str) -> str:
    """SQL for a text without Unicode white space at its ends."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def unescaped(text: str) -> str:
    """SQL for a text without line feeds and without backslashes before apostrophes."""
    return rf"replace(replace({text}, chr(10), ''), '\''', '''')"


def cleaned_title(title: str) -> str:
    """SQL for a cleaned title."""
    return trimmed(f"rtrim({unescaped(title)}, ' -')")


def cleaned_content(content: str) -> str:
    """SQL for a cleaned body."""
    return trimmed(f"regexp_replace({unescaped(content)}, '{BOILERPLATE_PATTERN}', '')")


def words(text: str) -> str:
    """SQL for the list of a text's words."""
    return rf"regexp_extract_all({text}, '[\p{{L}}\p{{N}}]+')"


def host(url: str) -> str:
    """SQL for a url's host, which is null unless the url is valid."""
    return f"lower(nullif(regexp_extract({url}, '{URL_AUTHORITY_PATTERN}', 1), ''))"


def local_time(instant: str) -> str:
    """SQL for an instant's local wall time."""
    return f"timezone('US/Eastern', {instant})"


def local_date(instant: str) -> str:
    """SQL for an instant's local day."""
    return f"CAST({local_time(instant)} AS DATE)"


# Each article's newest row.
CURRENT_ARTICLES = f"""
    SELECT *, {host("url")} AS host, {local_date("published_date")} AS local_date
    FROM landing
    QUALIFY url = 'Unknown link'
        OR row_number() OVER (PARTITION BY url ORDER BY extraction_date DESC, table_id DESC) = 1
"""

"""SQL expressions for validating and parsing media URLs."""

# MIME types by file extension.
MIME_TYPE_BY_SUFFIX = {
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "png": "image/png",
    "gif": "image/gif",
    "tif": "image/tiff",
    "mp3": "audio/mpeg",
    "wav": "audio/wav",
    "mp4": "video/mp4",
}

_USERINFO = r"(?:[^/?# \t\r\n]*@)?+"
_URL = rf"(?i)\A(?:https?|ftp)://{_USERINFO}[^/?#: \t\r\n][^ \t\r\n]*+\z"
_HOST = rf"://{_USERINFO}(\[[^/?#\]]*\]|[^/?#:]*)"
_PATH_SUFFIX = r"\A[^/]*+//[^/?#]*+/[^?#]*\.([A-Za-z0-9]++)(?:[?#]|\z)"


def is_valid_url(text: str) -> str:
    """Check whether trimmed text is an HTTP, HTTPS or FTP URL with a host and no whitespace."""
    return f"coalesce({text} RLIKE r'{_URL}', false)"


def host(url: str) -> str:
    """Extract the lowercase host, without user info or port."""
    return f"lower(regexp_extract({url}, r'{_HOST}', 1))"


def infer_mime_type(url: str) -> str:
    entries = ", ".join(
        f"'{suffix}', '{mime}'" for suffix, mime in MIME_TYPE_BY_SUFFIX.items()
    )
    return f"map({entries})[lower(regexp_extract({url}, r'{_PATH_SUFFIX}', 1))]"


def classify_media_format(mime_type: str) -> str:
    return f"""CASE left({mime_type}, 6)
        WHEN 'image/' THEN 'IMAGE' WHEN 'audio/' THEN 'SOUND' WHEN 'video/' THEN 'VIDEO'
    END"""

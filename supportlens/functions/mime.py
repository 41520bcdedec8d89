"""Plain-text e-mail drafts as URL-safe base64 MIME messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supportlens.functions.text import _col


def _b64(c: Column) -> Column:
    return F.base64(F.encode(c, "UTF-8"))


def mime_raw(recipients, subject, body) -> Column:
    """The URL-safe base64 of a UTF-8 plain-text MIME message.

    The subject is an RFC 2047 encoded word, the body is base64 with the usual
    76-character lines, and the ``To`` header is present only with recipients.
    """
    one_line = F.translate(_col(recipients), "\r\n", "")  # a line break could add headers of its own
    to_line = F.when(_col(recipients).isNotNull(), F.concat(F.lit("To: "), one_line, F.lit("\r\n"))).otherwise(F.lit(""))
    message = F.concat(
        F.lit('Content-Type: text/plain; charset="utf-8"\r\nMIME-Version: 1.0\r\nContent-Transfer-Encoding: base64\r\n'),
        to_line,
        F.lit("Subject: =?utf-8?b?"), F.translate(_b64(_col(subject)), "\r\n", ""), F.lit("?=\r\n\r\n"),
        _b64(_col(body)), F.lit("\r\n"),
    )
    return F.translate(_b64(message), "+/\r\n", "-_")

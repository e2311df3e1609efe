"""SMTP sink that sends job output as email."""

import smtplib
import ssl
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from email.message import EmailMessage
from itertools import chain

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row

# Pickle this module by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TIMEOUT_SECONDS = 60


def connect_with_tls(host: str, port: int) -> smtplib.SMTP:
    """Open an SMTP connection over TLS and verify the server's certificate."""
    context = ssl.create_default_context()
    return smtplib.SMTP_SSL(host, port, timeout=_TIMEOUT_SECONDS, context=context)


@dataclass(frozen=True)
class MailServer:
    """Sink that emails rows with the :data:`tonewatch.operators.mails.MAIL_FIELDS` schema.

    Uses one connection per partition. Delivery is at-least-once: an email resent after a crash
    has the same Message-ID, which lets email clients deduplicate it.
    """

    host: str
    sender: str
    recipients: Sequence[str]
    password: str | None = field(default=None, repr=False)
    port: int = smtplib.SMTP_SSL_PORT
    connect: Callable[[str, int], smtplib.SMTP] = connect_with_tls

    def write(self, df: DataFrame, batch_name: str) -> None:
        """Send one email for each row in the batch."""
        df.foreachPartition(lambda rows: self._send(rows, batch_name))

    def _send(self, rows: Iterator[Row], batch_name: str) -> None:
        first_row = next(rows, None)
        if first_row is None:
            return
        with self.connect(self.host, self.port) as connection:
            if self.password:
                connection.login(self.sender, self.password)
            for row in chain([first_row], rows):
                connection.send_message(self._message(row, batch_name))

    def _message(self, row: Row, batch_name: str) -> EmailMessage:
        message = EmailMessage()
        message["Message-ID"] = f"<{row.report_epoch}.{batch_name}@tonewatch>"
        message["From"], message["To"] = self.sender, ", ".join(self.recipients)
        message["Subject"] = row.subject
        message.set_content(row.text)
        for filename, content in row.attachments:
            encoded = content.encode()
            params = {"charset": "utf-8"}
            message.add_attachment(
                encoded, "text", "csv", filename=filename, params=params
            )
        return message

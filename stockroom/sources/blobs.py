"""Azure Blob Storage access using an account key or SAS token, with support for custom endpoints."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Protocol

from stockroom.functions import uris
from stockroom.sources.addresses import FetchError

DEFAULT_ENDPOINT_SUFFIX = "core.windows.net"


@dataclass(frozen=True)
class BlobAccount:
    """A parsed storage account connection string. Its repr excludes credentials."""

    #: Base URL of the account's containers.
    root: str
    #: Credential type: key or sas.
    credential: str
    #: Host used by Hadoop's ABFS connector, or None if the connector doesn't support the endpoint.
    file_system_host: str | None
    secret: str = field(repr=False)
    connection_string: str = field(repr=False)

    @classmethod
    def parse(cls, connection_string: str) -> "BlobAccount":
        """Parse a connection string, preferring a SAS token over a key and an endpoint over the account name."""
        pairs = (part.partition("=") for part in connection_string.split(";"))
        settings = {name.strip().lower(): value for name, _, value in pairs}
        account_name = settings.get("accountname")
        endpoint = settings.get("blobendpoint")
        sas_token = settings.get("sharedaccesssignature")
        account_key = settings.get("accountkey")
        if not (
            sas_token and (account_name or endpoint) or account_key and account_name
        ):
            raise FetchError(
                "The connection string has to hold AccountName and AccountKey,"
                " or SharedAccessSignature with AccountName or BlobEndpoint"
            )
        base_url = (
            endpoint
            or f"https://{account_name}.blob.{settings.get('endpointsuffix', DEFAULT_ENDPOINT_SUFFIX)}"
        ).removesuffix("/")
        endpoint_match = re.fullmatch(r"https://(\w+)\.blob\.([\w.-]+)", base_url)
        host = endpoint_match and f"{endpoint_match[1]}.dfs.{endpoint_match[2]}"
        return cls(
            base_url,
            "sas" if sas_token else "key",
            host,
            sas_token or account_key,
            connection_string,
        )

    def locate(self, uri: str) -> tuple[str, dict[str, str]] | None:
        """Return the ABFS URI and auth options for ``az://container/blob``, or None if Spark can't read it directly."""
        host = self.file_system_host
        if host is None:
            return None
        _, container, path = re.match(uris.URI_PARTS_PATTERN, uri).groups()
        options = {f"fs.azure.account.key.{host}": self.secret}
        if self.credential == "sas":
            token = self.secret.removeprefix("?")
            options = {
                f"fs.azure.account.auth.type.{host}": "SAS",
                f"fs.azure.sas.fixed.token.{host}": token,
            }
        return f"abfss://{container}@{host}/{path.lstrip('/')}", options


class BlobService(Protocol):
    """Interface for listing and reading blobs. Implementations are serialized and sent to executors."""

    def names(self, account: BlobAccount, container: str, prefix: str) -> Iterator[str]:
        """List the blob names in a container that start with ``prefix``."""

    def read(self, account: BlobAccount, container: str, name: str) -> Iterator[bytes]:
        """Stream a blob's contents in chunks."""


class AzureBlobService:
    """Azure SDK client that supports all connection string types. Requires ``azure-storage-blob`` on executors."""

    def names(self, account: BlobAccount, container: str, prefix: str) -> Iterator[str]:
        with self._open(account, container) as client:
            yield from client.list_blob_names(name_starts_with=prefix or None)

    def read(self, account: BlobAccount, container: str, name: str) -> Iterator[bytes]:
        with self._open(account, container) as client:
            yield from client.download_blob(name).chunks()

    @staticmethod
    def _open(account: BlobAccount, container: str):
        try:
            from azure.storage.blob import ContainerClient
        except ImportError:
            raise FetchError(
                "Install azure-storage-blob on the executors to stage blobs"
            ) from None
        return ContainerClient.from_connection_string(
            account.connection_string, container
        )

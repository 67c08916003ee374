"""Tests for tuning Python workers for short tasks."""

import os
import socket
from unittest.mock import Mock, call

from tabscore import workers


def test_sets_nodelay_and_quickack_only_on_loopback_tcp_and_leaves_sockets_open(
    monkeypatch,
):
    peers = [
        (socket.AF_INET, ("127.0.0.1", 1)),
        (socket.AF_INET, ("192.0.2.1", 1)),
        (socket.AF_UNIX, ""),
    ]
    loopback, *others = sockets = [
        Mock(family=family, getpeername=Mock(return_value=peer))
        for family, peer in peers
    ]

    def fake_socket(fileno):
        if fileno == len(sockets):
            raise OSError("Not a socket.")
        return sockets[fileno]

    with monkeypatch.context() as patch:
        patch.setattr(workers, "settle_worker", Mock())
        patch.setattr(socket, "TCP_QUICKACK", 12, raising=False)
        patch.setattr(socket, "socket", fake_socket)
        patch.setattr(os, "listdir", lambda _: list("3210"))
        assert list(workers.without_delays("ab")) == ["a", "b"]
    expected_calls = [
        call(socket.IPPROTO_TCP, option, True) for option in (socket.TCP_NODELAY, 12)
    ]
    assert loopback.setsockopt.call_args_list == 3 * expected_calls
    assert not any(sock.setsockopt.called for sock in others)
    assert all(
        sock.detach.call_count == 3 and not sock.close.called for sock in sockets
    )

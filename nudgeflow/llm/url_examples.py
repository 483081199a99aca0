"""A small labelled table of urls, written for this library, to train the url filter on."""

#: Hosts of gambling, pharmacy, adult, advertising and spam sites.
BLOCKED_HOSTS = """
online-casino.example.com casino-royal.example.net best-casino-bonus.example.org casino-slots.example.com
free-slots.example.net poker-win.example.com win-jackpot.example.org lucky-jackpot.example.net
sports-bets.example.com free-bets-now.example.org bet-today.example.net betting-tips.example.com
cheap-meds.example.com cheap-pills-online.example.net diet-pills.example.org buy-pills.example.com
cheap-viagra.example.net pharmacy-discount.example.com buy-cheap-rx.example.org
adult-video.example.com adult-cams.example.net adult-dating.example.org hot-adult.example.com
xxx-tube.example.com sex-chat.example.net porn-free.example.org nude-cams.example.com
ads-server.example.com ads-click.example.net click-ads.example.org ad-track.example.com
track-clicks.example.net user-track.example.org tracker-ads.example.com popup-ads.example.net
spam-site.example.com link-farm.example.net spam-links.example.org seo-farm.example.com
content-farm.example.org cheap-loans.example.com payday-loans.example.net quick-money.example.org
replica-watches.example.com free-iphone-win.example.net crypto-doubler.example.org
""".split()

#: Hosts of news, reference, research, hobby and business sites, and names without a meaning.
ALLOWED_HOSTS = """
city-news.example.com daily-herald.example.org weather-today.example.net science-journal.example.org
open-library.example.org history-museum.example.net university.example.edu school-district.example.org
cooking-notes.example.com garden-diary.example.net travel-stories.example.com mountain-hikes.example.org
python-docs.example.org code-forum.example.com linux-wiki.example.net maths-help.example.org
city-council.example.org health-service.example.org public-radio.example.net film-reviews.example.com
bike-repair.example.net book-club.example.org chess-school.example.com music-theory.example.net
small-bakery.example.com law-office.example.net architects.example.org carpentry.example.com
the-thinker.example.net tionary.example.com erand.example.org thistle.example.net onether.example.com
hereand.example.org tintion.example.net anther.example.com rester.example.org inthe.example.net
other-one.example.com thorn.example.org blether.example.net western.example.com stones.example.org
""".split()

#: Each host is seen under some of these prefixes and paths, which say nothing about it.
PREFIXES = ("", "www.", "m.", "blog.")
PATHS = ("/", "/en/12", "/de/345.html", "/fr/678/", "/es/90", "/about", "/2024/05/article.html")


def labelled_urls() -> list[tuple[str, int]]:
    """``(url, blocked)`` pairs; every host appears under two prefixes and paths."""
    return [
        (f"https://{PREFIXES[(i + k) % 4]}{host}{PATHS[(2 * i + 3 * k) % 7]}", blocked)
        for blocked, hosts in ((1, BLOCKED_HOSTS), (0, ALLOWED_HOSTS))
        for i, host in enumerate(hosts)
        for k in range(2)
    ]

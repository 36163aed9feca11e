"""Words that give away sites and pages without text worth training on.

Each category lists words of host names and words of paths. Several words in a
row are joined by ``-``. A word in a path says less than one in a host name,
since articles name their subject there, so paths have mostly phrases.
"""

from __future__ import annotations

HOST_WORDS_BY_CATEGORY = {
    "pharmacy": """
        ambien canadian-pharmacy cialis diet-pills drugstore hydrocodone levitra meds modafinil oxycontin painkillers
        percocet pharmacies pharmacy pharmacyonline phentermine pill pills propecia rx rxonline sildenafil tadalafil
        tramadol valium viagra vicodin weight-loss xanax""",
    "ads and tracking": """
        adclick adclicks adform adman adnetwork adnxs adroll ads adserver adserving adservice adsrv adsystem adtech advert
        advertising adverts adx affiliate affiliates banners clickbank clicktrack clicktracker criteo
        doubleclick googleadservices googlesyndication googletagmanager outbrain popads popunder
        retargeting scorecardresearch taboola trackers tracking web-stats""",
    "gambling": """
        baccarat bet365 betfair betting bets betway bingo blackjack bookmaker bookmakers casino casinos craps gamble gambling
        jackpot jackpots lotto poker pokies roulette slot-machine slots sportsbet sportsbook sweepstakes wager wagering""",
    "adult": """
        adult bdsm brazzers camgirl camgirls camsex chaturbate erotic erotica escort escorts fetish hentai hookup hookups livejasmin
        milf milfs nude nudes nsfw onlyfans playboy porn porno pornhub porntube redtube sex sexcam sexcams sexshop sexy stripper
        strippers webcams-sex xhamster xnxx xvideos xxx youporn""",
    "spam": """
        backlink backlinks bulk-mail buy-followers cheap-essays cheap-essay click-farm clickbait doorway earn-money essay-writing
        fake-watches free-followers free-gift free-iphone free-traffic get-rich giveaways link-exchange link-farm linkfarm linkfarms
        make-money mlm parked-domain payday payday-loan payday-loans paydayloans phishing replicas scam seo-links spam
        spammer spammers""",
    "piracy": """
        1337x crackz cracks eztv fitgirl fmovies free-movies full-crack gomovies keygen keygens kickass kickasstorrents
        libgen nulled piratebay pirated putlocker rarbg soap2day steamunlocked thepiratebay torrent torrents warez
        warezbb yify yts""",
}

PATH_WORDS_BY_CATEGORY = {
    "pharmacy": """
        buy-ambien buy-cialis buy-levitra buy-modafinil buy-pills buy-steroids buy-tramadol buy-valium buy-viagra buy-xanax
        canadian-pharmacy cheap-cialis cheap-meds cheap-pills cheap-viagra cialis-online generic-cialis generic-viagra no-prescription
        online-pharmacy order-viagra viagra-online without-prescription""",
    "ads and tracking": """
        ad-click ad-server ad-tracking adclick adframe adserver adserving adview affiliate-link banner-ads banner-click click-tracking
        clicktrack doubleclick pagead popunder tracking-pixel""",
    "gambling": """
        best-casino bet-now betting-tips bonus-code-casino casino-bonus casino-games casino-online free-bets free-slots free-spins
        no-deposit-bonus online-betting online-casino online-casinos online-gambling online-poker online-slots play-poker slot-gacor
        sports-betting-odds""",
    "adult": """
        adult-videos cam-girls cam-sex camgirls escort-service escorts free-porn free-sex hentai live-sex nude-pics nude-photos porn
        porno porn-videos sex-cam sex-cams sex-chat sex-tube sex-video sex-videos xxx xxx-videos""",
    "spam": """
        buy-backlinks buy-followers buy-likes cheap-essay earn-money-fast essay-writing-service fake-rolex free-followers free-gift-card
        get-rich-quick link-farm make-money-fast make-money-online payday-loan payday-loans replica-bags replica-watches
        work-from-home-jobs write-my-essay""",
    "piracy": """
        cracked-apk crack-download download-crack download-torrent free-full-movie full-movie-download full-version-crack keygen keygens
        license-key-free magnet-link mod-apk nulled serial-key torrent-download torrents warez watch-free-movies""",
}
